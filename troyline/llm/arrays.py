"""Vectorised helpers for processing texts within a task. Texts are concatenated, with ``bounds`` as their offsets."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Translation table that maps ASCII whitespace to 0 and every other byte to 1.
NON_WHITESPACE_MASK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` at row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        bounds = find_run_bounds(
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // target_bytes
        )
        for start, stop in zip(bounds, bounds[1:]):
            yield batch.slice(start, stop - start)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs over which all keys are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and bounds of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of ``data``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def rolling_hash(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every sliding window of ``width`` symbols by repeated doubling."""
    symbols = symbols * np.uint64(_HASH_BASE)
    hashes, current_width = symbols, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width] * np.uint64(pow(_HASH_BASE, current_width, 2**64))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + symbols[current_width:]
            current_width += 1
    return hashes


def find_window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of windows that fit within one segment, and the window count per segment."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], counts), counts


class Words(NamedTuple):
    """Word offsets for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Each text in ``data`` is followed by a space, and ``bounds`` delimits
    the word indices of each text.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, word_byte_mask: bytes = NON_WHITESPACE_MASK) -> Words:
    """Split each text into words, defined as maximal runs of the bytes selected by ``word_byte_mask``."""
    data, byte_bounds = flat_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    is_word_byte = np.frombuffer(b"\0" + data.tobytes().translate(word_byte_mask), bool)
    starts, ends = (
        np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2).T.copy()
    )
    return Words(data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds))


def hash_words(words: Words) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, reading them in 8-byte chunks."""
    chunks = np.ndarray(
        len(words.data), "<u8", np.pad(words.data, (0, 8)), strides=(1,)
    )
    lengths = words.ends - words.starts
    hashes = mix64(chunks[words.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_word_idx = np.flatnonzero(lengths > 8)
    counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, counts)
    offsets = 8 * concat_ranges(1, counts)
    tail_chunks = (
        chunks[words.starts[word_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    np.add.at(hashes, word_idx, mix64(mix64(tail_chunks) + offsets.view(np.uint64)))
    return mix64(hashes + lengths.view(np.uint64))
