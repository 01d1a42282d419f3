"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Names that the operators use for temporary columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "shard",
    "rank",
    "slice",
    "cuts",
    "digest",
    "count",
    "node",
    "owner",
    "_salt",
    "a.b",
    "c d",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_sentence(rng: Random, n_words: int) -> str:
    """Generate a sentence of ``n_words`` synthetic words."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "ré",
        "su",
        "ten",
        "vor",
        "ñu",
        "pa",
        "zi",
        "dra",
        "ülk",
    ]
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
        )
        + "."
    )


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS``, each filled with its own name except the last, which is null."""
    literal_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS[:-1]]
    return docs.select(
        "*", *literal_columns, F.lit(None).cast("string").alias(CONFLICTING_COLUMNS[-1])
    )


def assert_conflicting_columns_preserved(
    result: pa.Table, *overwritten_columns: str
) -> None:
    for name in set(CONFLICTING_COLUMNS) - set(overwritten_columns):
        assert set(result[name].to_pylist()) == {
            None if name == CONFLICTING_COLUMNS[-1] else name
        }


def generate_overlapping_rows(seed: int) -> list[tuple]:
    """Generate exact and near duplicates, shared and periodic passages, a long text, nulls, blanks and duplicate ids."""
    rng = Random(seed)
    base = random_sentence(rng, 150)
    passage = random_sentence(rng, 60)
    long_text = random_sentence(rng, 9000)
    texts = [
        base,
        base,
        base.upper(),
        base.replace(" ", "\t\n ", 90),
        *[
            replace_random_words(rng, base, n_edits)
            for n_edits in (1, 1, 2, 3, 4, 6, 9)
        ],
        *[
            f"{random_sentence(rng, rng.randrange(40))} {passage} {random_sentence(rng, rng.randrange(40))}"
            for _ in range(12)
        ],
        f"{passage} {passage}",
        passage[:49],
        passage[:200],
        passage[150:],
        " ".join(words(passage)[:49]),
        " ".join(words(passage)[:50]),
        long_text,
        long_text[20_000:] + long_text[:9000],
        "ha " * 1500,
        "ho " + "ha " * 70,
        "\0" * 120,
        "\0" * 60 + "🙂" * 40,
        "🙃" + "🙂" * 40,
        "w" * 3000,
        "two words",
        "Two  WORDS",
        *["", "", " \n\t ", None, None],
        *[random_sentence(rng, rng.randrange(1, 80)) for _ in range(15)],
    ]
    rows = list(zip(rng.sample(range(-20, 200), len(texts)), texts))
    duplicate_text = random_sentence(rng, 70)
    edge_case_id_rows = [
        (None, base),
        (None, duplicate_text),
        (None, None),
        (300, duplicate_text),
        (300, f"{duplicate_text} more"),
        (2**62, base),
    ]
    return [*rows, *rows[:2], *edge_case_id_rows]
