"""Tokenize texts inside Spark tasks, producing the same token ids as the underlying tokenizer library."""

import hashlib
import json
import os
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from troyline.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flat_bytes,
    flatten_list_array,
    to_list_array,
)

# Normalizer and pre-tokenizer configs for which no token crosses a ``_split_into_fragments`` boundary.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT_CONFIG = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_SPLITTABLE_CONFIGS = [
    (None, _BYTE_LEVEL_CONFIG | {"use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _NORMALIZERS},
        {
            "type": "Sequence",
            "pretokenizers": [
                _WORD_SPLIT_CONFIG,
                _BYTE_LEVEL_CONFIG | {"use_regex": False},
            ],
        },
    ),
]
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]

_MAX_FILE_BYTES = 2**27
_MEMO_BYTES = 40 * 2**20
_TEXTS_PER_CALL = 1000


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Tokenizer:
    """Wrapper for a tokenizers ``.json`` file or a sentencepiece ``.model`` file, read once and broadcast.

    No special tokens are added, and nothing is truncated or padded. If the tokenizer is known to encode words
    independently, each worker caches token ids per word and only calls the library on cache misses.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        if os.path.getsize(path) > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to be a tokenizer")
        content = Path(path).read_bytes()
        self._library = "sentencepiece" if path.endswith(".model") else "tokenizers"
        self._is_wordwise = self._library == "tokenizers" and _is_wordwise(
            json.loads(content)
        )
        self.digest = hashlib.sha256(
            f"{self._library} {version(self._library)} ".encode() + content
        ).hexdigest()
        # A worker deserializes a broadcast once, so anything it adds to this dict is shared by all its tasks.
        self._state = spark.sparkContext.broadcast({"file": content})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text bounds. ``texts`` must not contain nulls."""
        if not self._is_wordwise:
            ids, lengths = flatten_list_array(self._ask_library(texts))
            return ids, lengths_to_bounds(lengths)
        fragments, bounds = _split_into_fragments(texts)
        dict_encoded = fragments.dictionary_encode()
        ids, lengths = flatten_list_array(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return ids, lengths_to_bounds(lengths)[bounds]

    def _recall(self, fragments: pa.Array) -> pa.Array:
        """Return token ids for distinct fragments. Misses are added to the worker's cache, which is reset when full."""
        state = self._state.value
        if "memo" not in state or state["memo"].nbytes > _MEMO_BYTES:
            state["memo"] = pa.record_batch(
                {"fragment": fragments[:0], "ids": self._ask_library(fragments[:0])}
            )
        cache = state["memo"]
        # Build the hash table on the batch (the smaller side) and probe with the cache. Unmatched entries go to a dummy slot.
        cache_indices = np.full(len(fragments) + 1, -1)
        cache_indices[
            pc.index_in(cache["fragment"], value_set=fragments).fill_null(-1).to_numpy()
        ] = np.arange(len(cache))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(cache) + np.arange(len(misses))
        new_fragments = fragments.take(misses)
        state["memo"] = pa.concat_batches(
            [
                cache,
                pa.record_batch(
                    {"fragment": new_fragments, "ids": self._ask_library(new_fragments)}
                ),
            ]
        )
        return state["memo"]["ids"].take(cache_indices[:-1])

    def _ask_library(self, texts: pa.Array) -> pa.Array:
        model, ids = self._model(), []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].cast(pa.string()).to_pylist()
            if self._library == "sentencepiece":
                ids += model.encode(batch, num_threads=1)
            else:
                ids += [
                    encoded.ids
                    for encoded in model.encode_batch_fast(
                        batch, add_special_tokens=False
                    )
                ]
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_bounds(np.fromiter(map(len, ids), int)),
        )

    def _model(self) -> tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor:
        state = self._state.value
        if "model" not in state and self._library == "sentencepiece":
            state["model"] = sentencepiece.SentencePieceProcessor(
                model_proto=state["file"]
            )
        elif "model" not in state:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            state["model"] = tokenizers.Tokenizer.from_buffer(state["file"])
            state["model"].no_truncation()
            state["model"].no_padding()
        return state["model"]


def _is_wordwise(config: dict) -> bool:
    added_tokens = config["added_tokens"]
    contents = pa.array([token["content"] for token in added_tokens], pa.string())
    return (
        (config["normalizer"], config["pre_tokenizer"]) in _WORD_SPLITTABLE_CONFIGS
        and not config["model"].get("dropout")
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        )
        and not any(token["content"][0] in " \n.,!" for token in added_tokens)
        and len(_split_into_fragments(contents)[0]) == len(added_tokens)
    )


def _split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into fragments and return them with per-text bounds.

    Splits occur before a space or newline that follows a visible character, and before any of ``.,!`` that follows
    an ASCII letter.
    """
    data, bounds = flat_bytes(texts)
    padded = np.concatenate([np.zeros(2, np.uint8), data])
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_two_bytes = padded[spaces].astype(np.uint16) << 8 | padded[spaces + 1]
    punctuation = np.flatnonzero(
        (data == ord(".")) | (data == ord(",")) | (data == ord("!"))
    )
    prev_lowercase = padded[punctuation + 1] | 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        spaces[
            (padded[spaces + 1] > ord(" "))
            & ~np.isin(prev_two_bytes, _UNICODE_SPACE_SUFFIXES)
        ]
    ] = True
    is_boundary[
        punctuation[(prev_lowercase >= ord("a")) & (prev_lowercase <= ord("z"))]
    ] = True
    is_boundary[bounds] = True
    split_points = np.flatnonzero(is_boundary)
    return to_binary_array(data, split_points), np.searchsorted(split_points, bounds)
