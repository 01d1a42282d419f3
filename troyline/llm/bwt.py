"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them without re-sorting their suffixes.

Merging uses the interleave refinement of Holt and McMillan (2014), which also yields the longest common prefix (LCP)
array, as shown by Egidi and Manzini (2017). Each symbol is a byte value plus one, which cannot overflow for UTF-8.
Symbol 0 is the string terminator; terminators sort by string index and never match each other. Multiple BWTs are
concatenated in one array.
"""

import numpy as np

from troyline.llm.arrays import segment_indices, find_run_bounds


def compute_bwts(
    data: np.ndarray, bounds: np.ndarray, collection_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one BWT per string collection and return the concatenated BWTs with their bounds.

    ``bounds`` delimits the strings in ``data``, and ``collection_bounds`` groups those strings into collections.
    """
    symbols = np.insert(data + 1, bounds[1:], 0)
    bwt_bounds = bounds[collection_bounds] + collection_bounds
    # Each string is preceded by another string's terminator, which substitutes for its own.
    return (
        symbols[_build_suffix_array(symbols, segment_indices(np.diff(bwt_bounds))) - 1],
        bwt_bounds,
    )


def _build_suffix_array(symbols: np.ndarray, collection_ids: np.ndarray) -> np.ndarray:
    """Build each collection's suffix array by prefix doubling. Each iteration sorts only the suffixes still tied."""
    order, run_bounds, depth = _sort_suffixes_by_prefix(symbols, collection_ids)
    rank = np.empty(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    while len(tied):
        run_lengths = np.diff(run_bounds)
        rank[order[tied]] = np.repeat(tied[run_bounds[:-1]], run_lengths)
        tied = tied.compress(np.repeat(run_lengths > 1, run_lengths))
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank[suffixes + depth]
        depth = 2 * depth
        # The stable sort is fast here because only short runs are out of order.
        key_order = np.argsort(keys, kind="stable")
        order[tied], run_bounds = suffixes[key_order], find_run_bounds(keys[key_order])
    return order


def _sort_suffixes_by_prefix(
    symbols: np.ndarray, collection_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Sort suffixes by the longest prefix that fits in one integer key.

    Returns the sort order, the bounds of the runs of tied suffixes, and the prefix length.
    """
    size = len(symbols)
    index_bits = len(symbols).bit_length()
    depth = (63 - index_bits - int(collection_ids.max(initial=0)).bit_length()) // 8
    keys = collection_ids.copy()
    padded = np.pad(symbols, (0, depth))
    is_active = np.ones(size, bool)
    for offset in range(depth):
        symbol = padded[offset : offset + size] * is_active
        is_active = symbol != 0
        keys <<= 8
        keys |= symbol
    keys = np.sort(keys << index_bits | np.arange(size))
    order = keys & 2**index_bits - 1
    # A suffix that has reached its terminator never ties with another.
    return (
        order,
        find_run_bounds(keys >> index_bits, np.where(is_active[order], -1, order)),
        depth,
    )


def compute_lf_mapping(bwt: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute the LF mapping from each row to the row of the same BWT whose suffix is one symbol longer."""
    symbol_order = np.argsort(bwt, kind="stable")
    bwt_ids = segment_indices(np.diff(bounds)).astype(np.min_scalar_type(len(bounds)))
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[symbol_order[np.argsort(bwt_ids[symbol_order], kind="stable")]] = (
        np.arange(len(bwt))
    )
    return lf_mapping


def merge(
    bwt: np.ndarray, lf_mapping: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of the BWTs so that their suffixes are sorted by the first ``depth`` symbols.

    Returns the rows in merged order and each row's LCP length with the previous row, capped at ``depth``.
    Each pass stably sorts the rows by symbol, refining an interleave that is correct for h symbols into one that
    is correct for h + 1. The index of the pass that first separates two adjacent rows is their LCP length.
    """
    string_ends = lf_mapping[bwt == 0]
    interleave = np.arange(len(bwt))
    block_ids = np.zeros(len(bwt), np.int32)
    lcp = np.zeros(len(bwt), np.min_scalar_type(depth))
    is_bucket_start = np.zeros(len(bwt), bool)
    is_bucket_start[find_run_bounds(np.sort(bwt, kind="stable"))[:-1]] = True
    is_bucket_start[: len(string_ends)] = True
    for _ in range(depth):
        # For bytes, NumPy's stable sort is a single counting sort pass, so no suffixes are compared.
        symbol_order = np.argsort(bwt.take(interleave), kind="stable")
        interleave = lf_mapping.take(interleave.take(symbol_order))
        block_ids = block_ids.take(symbol_order)
        interleave[: len(string_ends)] = string_ends
        is_boundary = is_bucket_start.copy()
        is_boundary[1:] |= block_ids[1:] != block_ids[:-1]
        if is_boundary.all():
            break
        lcp += ~is_boundary
        block_ids = np.cumsum(is_boundary, dtype=np.int32)
    return interleave, lcp


def locate_suffixes(
    bwt: np.ndarray, lf_mapping: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the string index and offset of each row's suffix by following the LF mapping from the terminators."""
    rows = lf_mapping[bwt == 0]
    active_ids, steps = np.arange(len(rows)), 0
    string_ids = np.empty(len(bwt), np.int64)
    offsets_from_end = np.empty(len(bwt), np.int64)
    while len(rows):
        string_ids[rows], offsets_from_end[rows] = active_ids, steps
        is_active = bwt[rows] != 0
        rows = lf_mapping[rows[is_active]]
        active_ids = active_ids[is_active]
        steps = steps + 1
    return string_ids, np.bincount(string_ids)[string_ids] - 1 - offsets_from_end
