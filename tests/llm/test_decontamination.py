"""Test greedy string tiling against a brute-force longest-match search, and the join against all-pairs tiling."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    replace_random_words,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from troyline.llm import decontamination
from troyline.llm.tiling import greedy_string_tiling

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_tiles(item, doc, min_match):
    item, doc, tiles = [*item, "end of item"], [*doc, "end of document"], []

    def match_length(item_start, doc_start):
        return next(
            offset
            for offset in range(len(item))
            if item[item_start + offset] != doc[doc_start + offset]
        )

    while True:
        starts = [
            (item_start, doc_start)
            for item_start, item_token in enumerate(item)
            for doc_start, doc_token in enumerate(doc)
            if item_token == doc_token
        ]
        item_start, doc_start = max(
            starts, key=lambda start: match_length(*start), default=(-1, -1)
        )
        if (longest := match_length(item_start, doc_start)) < min_match:
            return tiles
        tiles.append((item_start, doc_start, longest))
        (
            item[item_start : item_start + longest],
            doc[doc_start : doc_start + longest],
        ) = (item[-1:] * longest, doc[-1:] * longest)


token_runs_strategy = st.lists(
    st.tuples(st.lists(st.integers(1, 3), max_size=4), st.integers(1, 8)), max_size=5
)
token_sequence_strategy = token_runs_strategy.map(
    lambda runs: [token for pattern, n_repeats in runs for token in pattern * n_repeats]
)


@settings(deadline=None)
@given(token_sequence_strategy, token_sequence_strategy, st.integers(1, 6))
def test_greedy_string_tiling_matches_reference(item, doc, min_match):
    tiles = greedy_string_tiling(
        np.array(item, np.uint64), np.array(doc, np.uint64), min_match
    )
    assert tiles == reference_tiles(item, doc, min_match)


def reference_leaks(text, items):
    def tokenize(raw_text):
        return re.findall(r"[^\W_]+", (raw_text or "").lower())

    for item_id, item in set(items):
        tiles = reference_tiles(tokenize(item), tokenize(text), 5)
        if tiles and 2 * sum(length for *_, length in tiles) >= len(tokenize(item)):
            yield item_id, tuple(tiles)


@pytest.mark.parametrize("filter_cells", [2**23, 1])
def test_leaks_match_all_pairs_reference(spark, monkeypatch, filter_cells):
    monkeypatch.setattr(decontamination, "_MOST_CELLS", filter_cells)
    rng = Random(10)
    question = random_sentence(rng, 40)
    template = random_sentence(rng, 9)
    question_words = question.split()
    items = [
        (0, question),
        (0, question),
        (1, None),
        (2, "Yes."),
        (None, random_sentence(rng, 12)),
    ]
    items += [(10 + i, f"{template} {random_sentence(rng, 3 + i)}") for i in range(20)]
    texts = {
        "whole": f"{random_sentence(rng, 900)} {question} {random_sentence(rng, 30)}",
        "reordered": " filler ".join(
            " ".join(question_words[start : start + 8]) for start in (24, 0, 32, 16, 8)
        ),
        "restyled": "“" + "”—\n“".join(question_words).upper() + "”",
        "edited": replace_random_words(rng, question, 2),
        "half": " ".join(question_words[:20]),
        "under half": " ".join(question_words[:19]),
        "one passage often": " ".join(question_words[:10] * 6),
        "template alone": template,
        "template and some": " ".join(items[-2][1].split()[:15]),
        "item without id": items[4][1],
        "clean": f"Yes. {random_sentence(rng, 200)}",
    }
    rows = [
        *enumerate(texts.values()),
        (0, texts["whole"]),
        (0, "other"),
        (None, question),
        (50, None),
        (51, ""),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result = decontamination.with_leaks(
        docs, create_df(spark, BENCHMARK_SCHEMA, items)
    ).toArrow()

    def to_leak_set(leaks):
        return frozenset(
            (leak["item_id"], tuple(tuple(tile.values()) for tile in leak["tiles"]))
            for leak in leaks
        )

    actual = [
        (row["doc_id"], row["text"], to_leak_set(row["leaks"]))
        for row in result.to_pylist()
    ]
    assert Counter(actual) == Counter(
        (*row, frozenset(reference_leaks(row[1], items))) for row in rows
    )
    clean_texts = {text for _, text, leaks in actual if not leaks}
    assert [name for name, text in texts.items() if text in clean_texts] == [
        "under half",
        "one passage often",
        "clean",
    ]
    assert_conflicting_columns_preserved(result)


def test_empty_benchmark_keeps_all_documents(spark):
    rows = [(None, None), (1, "one two three four five six")]
    assert (
        collect_sorted_rows(
            decontamination.drop_contaminated(
                create_documents_df(spark, rows), create_df(spark, BENCHMARK_SCHEMA, [])
            )
        )
        == rows
    )
