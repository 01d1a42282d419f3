"""Corpus pipeline: clean, deduplicate, decontaminate and pack raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve the input schema, updating ``n_chars`` if present. The first stage drops null and empty texts, and the third
drops duplicate rows. Long texts are not truncated, extra columns pass through regardless of name or value, and empty
input produces empty output. See each operator's docstring for how null and duplicate ids are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troyline.llm import quality
from troyline.llm.decontamination import drop_contaminated
from troyline.llm.frames import (
    WORD_PATTERN,
    read_table,
    materialize,
    unique_column_name,
)
from troyline.llm.jaccard import drop_near_duplicates
from troyline.llm.line_dedup import remove_repeated_chunks
from troyline.llm.packing import pack_pieces, tokenize_into_pieces
from troyline.llm.queries import EOS_TOKEN_ID, PACKING_TOKENIZER, SEQUENCE_TOKENS
from troyline.llm.tokenizer import resolve_tokenizer_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules."""
    return _recompute_n_chars(quality.clean_documents(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus, and drop documents left with no words as a result."""
    removed_col = unique_column_name(docs, "removed")
    deduplicated = remove_repeated_chunks(docs, removed=removed_col)
    return _recompute_n_chars(
        deduplicated.filter(
            (F.size(removed_col) == 0) | F.col("text").rlike(WORD_PATTERN)
        ).drop(removed_col)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning each piece's position, token ``ids`` and their checksum."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    packed = pack_pieces(pieces, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
