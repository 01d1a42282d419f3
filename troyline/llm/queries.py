"""Entry points that each run one corpus operator with production settings on a full table in ``folder``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troyline.llm import quality
from troyline.llm.decontamination import with_leaks
from troyline.llm.frames import read_table, text_or_empty
from troyline.llm.jaccard import near_duplicate_classes
from troyline.llm.line_dedup import remove_repeated_chunks
from troyline.llm.packing import pack_pieces, tokenize_into_pieces
from troyline.llm.sharding import assign_shards, shard_of
from troyline.llm.substring_dedup import remove_repeated_passages
from troyline.llm.suffix_dedup import remove_repeated_bytes
from troyline.llm.token_counts import with_token_counts
from troyline.llm.tokenizer import resolve_tokenizer_path
from troyline.llm.url_filter import Rule, classify_urls, is_prose
from troyline.runtime import new_storage_root
from troyline.sources.store import Store

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the rate of non-prose pages for its path template."""
    classified = classify_urls(
        read_table(spark, folder, "pages"), is_prose(F.col("html")), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document, and return counts and a checksum per document."""
    n_spans = F.size("spans").cast("bigint").alias("n_spans")
    checksum = F.sha2("kept", 256).alias("kept_sha256")
    return remove_repeated_bytes(_read_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", n_spans, checksum
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences, and return each piece's position and a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        _read_documents(spark, folder), tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document, and return counts and a checksum per document."""
    normalized_text = F.trim(
        F.regexp_replace(F.regexp_replace("text", r"[\x09-\x0D]", " "), "  +", " ")
    )
    checksum = F.sha2(normalized_text, 256).alias("kept_sha256")
    return remove_repeated_passages(_read_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", checksum
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove line chunks seen earlier in the corpus, and return each text with its removed chunk and line counts."""
    n_lines = F.aggregate(
        "removed", F.lit(0), lambda acc, chunk: acc + chunk["end"] - chunk["start"]
    )
    counts = [
        F.size("removed").alias("n_removed_chunks"),
        n_lines.alias("n_removed_lines"),
    ]
    return remove_repeated_chunks(_read_documents(spark, folder)).select(
        "doc_id", "text", *counts
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity of at least 75%."""
    return near_duplicate_classes(_read_documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, removed line and character counts, and pass/fail flag."""
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    reject_cols = [f"{reason}_lines" for reason in quality.LINE_REJECT_REASONS]
    return quality.assess_quality(_read_documents(spark, folder)).select(
        *base_cols, *reject_cols, "lost_chars"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and report the item with the highest coverage."""
    annotated = with_leaks(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    best_match = F.get("leaks", 0)
    return annotated.select(
        "doc_id",
        best_match.isNotNull().alias("contaminated"),
        F.size("leaks").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        best_match["coverage"].alias("coverage"),
    )


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's record size, checksum, shard and slot for 40 shards, and shard after resharding to 41."""
    records = _read_documents(spark, folder).withColumns(
        {
            "size": F.octet_length(text_or_empty()).cast("bigint")
            + RECORD_OVERHEAD_BYTES,
            "text_crc32": F.crc32(text_or_empty().cast("binary")),
        }
    )
    strategy = F.lit("key").alias("law")
    new_shard = shard_of(F.col("doc_id"), NUM_SHARDS + 1).alias("grown_shard")
    return assign_shards(records, NUM_SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", new_shard
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    storage_root: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over 1,024 tokens. The cache persists in ``storage_root``."""
    store = Store(spark, storage_root or new_storage_root(spark))
    docs = _read_documents(spark, folder).withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("bigint")
    )
    counted = with_token_counts(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir), store
    )
    return counted.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
