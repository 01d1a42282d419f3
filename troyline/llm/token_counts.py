"""Cached token counting: each distinct text is encoded once per tokenizer, across all rows and runs."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troyline.llm.arrays import split_batches
from troyline.llm.frames import nest_row, materialize, text_or_empty, unnest_row
from troyline.llm.hot_keys import HotKeys
from troyline.llm.tokenizer import Tokenizer
from troyline.sources.store import Store, StoredTable

_CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def get_token_count_cache(store: Store) -> StoredTable:
    """Return the append-only token count table, keyed by tokenizer digest and normalised text digest."""
    return store.table("token_counts", _CACHE_SCHEMA)


def with_token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    store: Store,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add an ``n_tokens`` column to ``docs``. Cache misses are encoded once and appended to the cache in ``store``.

    Text is converted to valid UTF-8, with null treated as empty, and then passed to ``normalise``. The result is both
    hashed and counted, so runs with different normalisation can share a cache. Different tokenizers can also share it,
    since their digest covers the file and the library version. An interrupted run leaves the cache unchanged.

    Long texts are not truncated. Ids are only used to salt hot keys, and may be null or duplicated. Duplicate rows
    each get a count. An existing ``n_tokens`` column is overwritten, and empty input produces empty output.
    """
    tokenizer = Tokenizer(docs.sparkSession, tokenizer_file)
    cache = get_token_count_cache(store)
    text = normalise(text_or_empty()) if normalise else text_or_empty()
    digest = F.unhex(F.sha2(text, 256)).alias("digest")

    def read_cached_counts() -> DataFrame:
        return cache.read_all().filter(F.col("tokenizer") == tokenizer.digest)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2**22):
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "n_tokens": np.diff(tokenizer.encode(batch["text"])[1]),
                }
            )

    digest_counts = materialize(docs.groupBy(digest).count())
    # Materialize the misses so Spark knows their size and, when they are few, filters the texts before shuffling.
    cache_misses = materialize(
        digest_counts.select("digest").join(read_cached_counts(), "digest", "left_anti")
    )
    if not cache_misses.isEmpty():
        texts = (
            docs.select(digest, text.alias("text"))
            .dropDuplicates(["digest"])
            .join(cache_misses, "digest", "left_semi")
        )
        new_counts = texts.mapInArrow(count_tokens, "digest binary, n_tokens bigint")
        cache.append(new_counts.select(F.lit(tokenizer.digest).alias("tokenizer"), "*"))
    joined = HotKeys.of(digest_counts, ["digest"]).join(
        nest_row(docs, "doc_id", digest),
        read_cached_counts(),
        ["digest"],
        "doc_id",
        "left",
    )
    return unnest_row(joined, n_tokens=F.col("n_tokens"))
