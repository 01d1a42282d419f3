"""Exact Jaccard similarity self-join on word n-grams, using prefix filtering (PPJoin+, Xiao et al., 2008).

Texts are split on ASCII whitespace, with A-Z lowercased. Each text becomes a set of distinct n-grams (shingles); a
text with fewer than n words becomes a single shingle. Each shingle is encoded as a token: its corpus frequency bucket
followed by 56 bits of its hash. Sorting a set puts rare tokens first, and two similar sets must share a token in
their prefixes. Identical texts map to a single node in the join. Similarity thresholds are integer percentages.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troyline.llm.arrays import (
    lengths_to_bounds,
    to_list_array,
    segment_indices,
    concat_ranges,
    rolling_hash,
    find_run_bounds,
    split_words,
    hash_words,
)
from troyline.llm.census import SHARD_BYTES, Census
from troyline.llm.components import connected_components
from troyline.llm.frames import (
    nest_row,
    row_key,
    materialize,
    text_or_empty,
    unnest_row,
)
from troyline.llm.hot_keys import HotKeys
from troyline.operators.skew import salted_join, with_group_aggregates

# Number of token ranges the suffix filter splits a pair of suffixes into.
_SUFFIX_PARTS = 16
_TOKEN_SETS_SCHEMA = "digest binary, node bigint, size bigint, tokens array<bigint>"
_EDGES_SCHEMA = "low bigint, high bigint, shared bigint, united bigint"


def near_duplicate_classes(
    docs: DataFrame,
    ngram_size: int = 5,
    threshold_pct: int = 75,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Two texts share an edge if their similarity is at least ``threshold_pct``, and ``component_id`` is the smallest id
    in the connected component. A candidate pair skips verification only if other edges already connect it, so the
    cost of a near-duplicate cluster is linear in its size rather than quadratic.

    A text that is null or has no words has an empty set and matches nothing. Long texts are not truncated. Each row
    is evaluated on its own text, even if ids or rows are duplicated. A row with a null id can connect other rows but
    never supplies the component id. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(docs, ngram_size, threshold_pct, shard_bytes).drop("key")


def drop_near_duplicates(
    docs: DataFrame, ngram_size: int = 5, threshold_pct: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each ``near_duplicate_classes`` cluster, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are kept only if their cluster has no id.
    """
    components = _assign_components(docs, ngram_size, threshold_pct, SHARD_BYTES)
    canonical = components.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return unnest_row(
        nest_row(docs, row_key().alias("key"))
        .dropDuplicates(["key"])
        .join(canonical, "key", "left_semi")
    )


def find_similar_pairs(
    docs: DataFrame,
    ngram_size: int = 5,
    threshold_pct: int = 75,
    shard_bytes: int = SHARD_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similarity edges between distinct texts, and a mapping from each ``doc_id`` to its text's ``node``.

    An edge has the two node ids as ``low`` and ``high``, and the intersection and union sizes as ``shared`` and
    ``united``. Nulls and duplicates are handled as in ``near_duplicate_classes``. The number of edges is quadratic in
    cluster size, so prefer that function when clusters may be large.
    """
    rows, token_sets = _build_token_sets(docs, ngram_size, threshold_pct, shard_bytes)
    postings = _build_prefix_postings(token_sets, threshold_pct)
    pairs = postings.join(
        postings.withColumnRenamed("entry", "partner"), "token"
    ).filter("entry.node < partner.node")
    doc_nodes = salted_join(rows, token_sets, ["digest"], "key").select(
        "doc_id", "node"
    )
    return (
        _verify_pairs(
            materialize(_filter_candidate_pairs(pairs, threshold_pct)),
            token_sets,
            threshold_pct,
        ),
        doc_nodes,
    )


def _assign_components(
    docs: DataFrame, ngram_size: int, threshold_pct: int, shard_bytes: int
) -> DataFrame:
    """Assign each row to a connected component in two passes.

    The first pass pairs sets with their tokens' leaders, which connects most near duplicates. The second checks all
    remaining candidate pairs across components.
    """
    rows, token_sets = _build_token_sets(docs, ngram_size, threshold_pct, shard_bytes)
    leader_pairs = materialize(
        _filter_candidate_pairs(
            _pair_with_leaders(token_sets, threshold_pct), threshold_pct
        )
    )
    roots = connected_components(
        _verify_pairs(leader_pairs, token_sets, threshold_pct).select("low", "high")
    )
    remaining = _filter_candidate_pairs(
        _pair_across_components(token_sets, roots, threshold_pct), threshold_pct
    ).join(leader_pairs, ["low", "high"], "left_anti")
    roots = connected_components(
        _verify_pairs(materialize(remaining), token_sets, threshold_pct)
        .select("low", "high")
        .union(roots)
    )

    nodes = (
        token_sets.drop("tokens")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    members = materialize(
        salted_join(rows, nodes, ["digest"], "key").select(
            "key", "doc_id", "size", "root"
        )
    )
    labeled = with_group_aggregates(
        members,
        ["root"],
        [F.min("doc_id").alias("first_id")],
        F.lit(True),
        "key",
        "inner",
    )
    component_id = F.when(F.col("size") > 0, F.col("first_id")).otherwise(
        F.col("doc_id")
    )
    return labeled.select(
        "key",
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
    )


def _build_token_sets(
    docs: DataFrame, ngram_size: int, threshold_pct: int, shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their text ``digest``, and one token set per digest.

    A set stores only tokens that also occur in other texts, or none if there are too few to reach the threshold.
    """
    if ngram_size < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            f"n-grams of {ngram_size} words can't be joined at a similarity of {threshold_pct}%"
        )
    texts = docs.select(row_key().alias("key"), "doc_id", text_or_empty())
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    rows = materialize(texts.withColumn("n_bytes", F.octet_length("text")).drop("text"))
    census = Census.sized_for(rows, F.col("n_bytes"), shard_bytes)

    # Pick one canonical row per text and send each shard its list of them, so the texts are shuffled only once.
    canonical = rows.groupBy("digest").agg(F.min("key").alias("key"))
    canonical = canonical.groupBy(census.shard_of("key")).agg(
        F.collect_list(F.xxhash64("key")).alias("chosen")
    )
    shards = texts.select(census.shard_of("key"), "key", "digest", "text").join(
        canonical, "shard"
    )
    shards = shards.filter(F.array_contains("chosen", F.xxhash64("key"))).select(
        "shard", "digest", "text"
    )

    def extract_shingles(shard_texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, _ = _hash_shingles(
            _deduplicate_by_digest(shard_texts)["text"], ngram_size
        )
        return hashes, np.zeros(len(hashes), np.int32)

    def encode_token_sets(
        shard_key: tuple, shard_texts: pa.Table, shingle_counts: pa.Table
    ) -> pa.Table:
        distinct = _deduplicate_by_digest(shard_texts)
        hashes, text_idx = _hash_shingles(distinct["text"], ngram_size)
        [doc_freqs] = census.look_up(hashes, shingle_counts, "totals")
        sizes, n_repeated = (
            np.bincount(idx, minlength=len(distinct))
            for idx in (text_idx, text_idx[doc_freqs > 1])
        )
        can_match = 100 * n_repeated >= threshold_pct * sizes
        keep_mask = (doc_freqs > 1) & can_match[text_idx]
        freq_buckets = np.minimum(3 * np.log2(doc_freqs[keep_mask]), 127).astype(
            np.int64
        )
        bounds = lengths_to_bounds(n_repeated * can_match)
        tokens = _sort_within_segments(
            freq_buckets << 56 | (hashes[keep_mask] >> 8).view(np.int64), bounds
        )
        nodes = (shard_key[0].as_py() << 32) + np.arange(len(distinct))
        return pa.table(
            {
                "digest": distinct["digest"],
                "node": nodes,
                "size": sizes,
                "tokens": to_list_array(tokens, bounds),
            }
        )

    shingle_counts = census.repeated_keys(shards, extract_shingles).drop("origins")
    return rows, materialize(
        shards.groupBy("shard")
        .cogroup(shingle_counts.groupBy("shard"))
        .applyInArrow(encode_token_sets, _TOKEN_SETS_SCHEMA)
    )


def _deduplicate_by_digest(texts: pa.Table) -> pa.RecordBatch:
    digests = pc.unique(texts["digest"]).sort()
    return (
        texts.take(pc.index_in(digests, value_set=texts["digest"]))
        .combine_chunks()
        .to_batches()[0]
    )


def _hash_shingles(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct n-grams, and the source text index of each hash."""
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    # Zero-pad short texts to the length of one n-gram.
    starts = lengths_to_bounds(np.maximum(n_words, ngram_size))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = hash_words(words)
    counts = np.maximum(n_words - ngram_size + 1, n_words > 0)
    hashes = _sort_within_segments(
        rolling_hash(padded, ngram_size)[concat_ranges(starts[:-1], counts)] >> 8 << 8,
        lengths_to_bounds(counts),
    )
    text_idx = segment_indices(counts)
    distinct_idx = find_run_bounds(hashes, text_idx)[:-1]
    return hashes[distinct_idx], text_idx[distinct_idx]


def _sort_within_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    for start, stop in zip(bounds.tolist(), bounds[1:].tolist()):
        values[start:stop].sort()
    return values


def _build_prefix_postings(
    token_sets: DataFrame, threshold_pct: int, *extra_cols: str
) -> DataFrame:
    """Build an inverted index with one row per prefix ``token`` of each set.

    The ``entry`` struct describes the set; its ``rest`` field counts the remaining tokens, including this one.
    """
    n_tokens = F.size("tokens")
    min_overlap = F.ceil(F.col("size") * threshold_pct / 100)
    prefix = F.slice("tokens", 1, (n_tokens - min_overlap + 1).cast("int"))
    tokens = token_sets.filter(n_tokens > 0).select(
        "node", "size", *extra_cols, n_tokens.alias("listed"), F.posexplode(prefix)
    )
    entry = F.struct(
        "node",
        "size",
        (F.col("listed") - F.col("pos")).cast("bigint").alias("rest"),
        *extra_cols,
    )
    return tokens.select(F.col("col").alias("token"), entry.alias("entry"))


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold_pct: int
) -> Column:
    return overlap * (100 + threshold_pct) >= size_sum * threshold_pct


def _filter_candidate_pairs(pairs: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the distinct ``entry``/``partner`` node pairs that pass the length and positional filters."""
    nodes, sizes, n_remaining = (
        (F.col(f"entry.{name}"), F.col(f"partner.{name}"))
        for name in ("node", "size", "rest")
    )
    length_filter = 100 * F.least(*sizes) >= threshold_pct * F.greatest(*sizes)
    positional_filter = _meets_jaccard_threshold(
        F.least(*n_remaining), sizes[0] + sizes[1], threshold_pct
    )
    candidates = pairs.filter(
        (nodes[0] != nodes[1]) & length_filter & positional_filter
    )
    return candidates.select(
        F.least(*nodes).alias("low"), F.greatest(*nodes).alias("high")
    ).distinct()


def _pair_with_leaders(token_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each posting with its token's leader (``partner``): the set with the lowest fraction of rarer tokens."""
    centrality = F.col("entry.rest") / F.col("entry.size")
    aggregates = [
        F.max(F.struct(centrality, "entry"))["entry"].alias("partner"),
        F.count("*").alias("holders"),
    ]
    return with_group_aggregates(
        _build_prefix_postings(token_sets, threshold_pct),
        ["token"],
        aggregates,
        F.col("holders") > 1,
        "entry",
        "inner",
    )


def _pair_across_components(
    token_sets: DataFrame, roots: DataFrame, threshold_pct: int
) -> DataFrame:
    """Pair postings that share a token but belong to different components.

    Only postings outside the token's largest component probe for matches, so pairs within it are never generated.
    """
    members = roots.unionByName(roots.withColumn("node", F.col("root")).distinct())
    weighted = with_group_aggregates(
        members, ["root"], [F.count("*").alias("weight")], F.lit(True), "node", "inner"
    )
    labeled = token_sets.join(materialize(weighted), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    aggregates = [
        F.max(F.struct("entry.weight", "entry.root"))["root"].alias("largest"),
        F.min("entry.size").alias("shortest"),
        (F.min("entry.root") < F.max("entry.root")).alias("is_mixed"),
    ]
    postings = _build_prefix_postings(labeled, threshold_pct, "root", "weight")
    cross_component = with_group_aggregates(
        postings, ["token"], aggregates, F.col("is_mixed"), "entry", "inner"
    )
    candidates = cross_component.filter(
        _meets_jaccard_threshold(
            F.col("entry.rest"), F.col("entry.size") + F.col("shortest"), threshold_pct
        )
    )
    candidates = materialize(
        candidates.select(
            "token",
            "entry",
            (F.col("entry.root") == F.col("largest")).alias("in_largest"),
        )
    )
    probes = candidates.filter(~F.col("in_largest")).drop("in_largest")
    hot_tokens = HotKeys.of(candidates.groupBy("token").count(), ["token"])
    pairs = hot_tokens.join(
        candidates.withColumnRenamed("entry", "partner"), probes, ["token"], "partner"
    )
    return pairs.filter(
        F.col("in_largest") | (F.col("entry.root") < F.col("partner.root"))
    )


def _verify_pairs(
    pairs: DataFrame, token_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the ``pairs`` that meet the similarity threshold.

    The leader of a large cluster is paired with every member, so the joins are salted to avoid skew.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_sum = batch["low_size"].to_numpy() + batch["high_size"].to_numpy()
            min_overlap = -(-threshold_pct * size_sum // (100 + threshold_pct))
            tokens = (
                (cell.values.to_numpy() for cell in batch[name])
                for name in ("low_tokens", "high_tokens")
            )
            overlap = np.fromiter(map(_count_overlap, *tokens, min_overlap), np.int64)
            edges = {
                "low": batch["low"],
                "high": batch["high"],
                "shared": overlap,
                "united": size_sum - overlap,
            }
            yield pa.record_batch(edges).filter(overlap >= min_overlap)

    nonempty_sets = token_sets.filter(F.size("tokens") > 0).select(
        "node", "size", "tokens"
    )
    endpoints = pairs.select(F.explode(F.array("low", "high")).alias("node"))
    hot_nodes = HotKeys.of(endpoints.groupBy("node").count(), ["node"])
    for side, other_side in (("low", "high"), ("high", "low")):
        pairs = hot_nodes.join(
            pairs,
            nonempty_sets.toDF(side, f"{side}_size", f"{side}_tokens"),
            [side],
            other_side,
        )
    return pairs.mapInArrow(verify, _EDGES_SCHEMA)


def _count_overlap(one: np.ndarray, other: np.ndarray, needed: int) -> int:
    """Return the intersection size of two sorted sets, or 0 if the suffix filter proves it is below ``needed``."""
    last_prefix_token = min(one[-needed], other[-needed])
    split = one.searchsorted(last_prefix_token, "right")
    other_split = other.searchsorted(last_prefix_token, "right")
    prefix_overlap = len(
        np.intersect1d(one[:split], other[:other_split], assume_unique=True)
    )
    if (
        prefix_overlap + suffix_overlap_upper_bound(one[split:], other[other_split:])
        < needed
    ):
        return 0
    return prefix_overlap + len(
        np.intersect1d(one[split:], other[other_split:], assume_unique=True)
    )


def suffix_overlap_upper_bound(one: np.ndarray, other: np.ndarray) -> int:
    """Bound the overlap of two sorted suffixes by summing the smaller token count in each range between pivots."""
    pivots = one[:: len(one) // _SUFFIX_PARTS + 1]
    range_sizes = (
        np.diff(tokens.searchsorted(pivots), append=len(tokens))
        for tokens in (one, other)
    )
    return int(np.minimum(*range_sizes).sum())
