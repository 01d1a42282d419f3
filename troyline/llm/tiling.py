"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of token sequences."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from troyline.llm.arrays import lengths_to_bounds, rolling_hash, find_run_bounds

_INITIAL_SEARCH_LENGTH = 20


class Tile(NamedTuple):
    """A match of ``length`` tokens between an item and a document, with its start offset in each."""

    item_start: int
    doc_start: int
    length: int


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly select the longest match of at least ``min_match`` tokens that overlaps no existing tile.

    Ties are broken by the earliest start in the item, then in the document. Each scan looks for matches of at
    least the search length, which is halved until it reaches ``min_match``.
    """
    item_unmarked = np.ones(len(item), bool)
    doc_unmarked = np.ones(len(doc), bool)
    tiles = []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_match)
    while True:
        heap = sorted(
            _find_maximal_matches(item, doc, item_unmarked, doc_unmarked, search_length)
        )
        while heap:
            neg_length, item_start, doc_start = heapq.heappop(heap)
            item_slice = slice(item_start, item_start - neg_length)
            doc_slice = slice(doc_start, doc_start - neg_length)
            unmarked = item_unmarked[item_slice] & doc_unmarked[doc_slice]
            if unmarked.all():
                tiles.append(Tile(item_start, doc_start, -neg_length))
                item_unmarked[item_slice] = doc_unmarked[doc_slice] = False
            elif unmarked.any():
                run_bounds = find_run_bounds(unmarked).tolist()
                for start, stop in zip(run_bounds, run_bounds[1:]):
                    if unmarked[start] and stop - start >= search_length:
                        heapq.heappush(
                            heap, (start - stop, item_start + start, doc_start + start)
                        )
        if search_length == min_match or item_unmarked.sum() < min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _hash_unmarked_windows(
    tokens: np.ndarray, unmarked: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and hashes of the windows that contain no marked token."""
    prefix_sums = lengths_to_bounds(unmarked)
    starts = np.flatnonzero(prefix_sums[width:] - prefix_sums[:-width] == width)
    return starts, rolling_hash(tokens, width)[starts]


def _find_maximal_matches(
    item: np.ndarray,
    doc: np.ndarray,
    item_unmarked: np.ndarray,
    doc_unmarked: np.ndarray,
    width: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, item_start, doc_start)`` for each maximal unmarked match of at least ``width`` tokens."""
    item_starts, item_hashes = _hash_unmarked_windows(item, item_unmarked, width)
    doc_starts, doc_hashes = _hash_unmarked_windows(doc, doc_unmarked, width)
    # Index windows by their preceding token so that a scan can skip all those in the middle of a match at once.
    window_index = defaultdict(lambda: defaultdict(list))
    for item_start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        window_index[window_hash][
            (
                item[item_start - 1]
                if item_start and item_unmarked[item_start - 1]
                else None
            )
        ].append(item_start)
    is_candidate = np.isin(doc_hashes, item_hashes)
    for doc_start, window_hash in zip(
        doc_starts[is_candidate].tolist(), doc_hashes[is_candidate].tolist()
    ):
        prev_doc_token = (
            doc[doc_start - 1] if doc_start and doc_unmarked[doc_start - 1] else None
        )
        for prev_item_token, starts in window_index[window_hash].items():
            for item_start in (
                starts
                if prev_item_token is None or prev_item_token != prev_doc_token
                else ()
            ):
                max_length = min(len(item) - item_start, len(doc) - doc_start)
                item_slice = slice(item_start, item_start + max_length)
                doc_slice = slice(doc_start, doc_start + max_length)
                matches = (
                    (item[item_slice] == doc[doc_slice])
                    & item_unmarked[item_slice]
                    & doc_unmarked[doc_slice]
                )
                if (length := int(np.append(matches, False).argmin())) >= width:
                    yield -length, item_start, doc_start
