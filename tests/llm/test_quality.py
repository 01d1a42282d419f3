"""Test the quality rules against a pure Python reference and labelled documents."""

import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_overlapping_rows,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, collect_sorted_rows
from troyline.llm import quality, queries
from troyline.llm.frames import read_table

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
SENTENCE = "The harbour froze early that year, and no ship left before March."


def reference_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(5)
        }
    )
    metrics = (
        len(tokens),
        len("".join(tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *metrics,
        n_repeat_words,
        len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens),
    )


def test_base_metrics_match_reference(spark):
    def build_repetitive_text(n_unique_words):
        return "a b c d e " * 2 + " ".join(map(str, range(n_unique_words)))

    texts = [
        "x\n \nx\n \nx \n<a> | $5\u00a0%\u2028\x1c",
        "a a a a a a",
        "1 2 3 4 5 6 7 8 9 0",
    ]
    rows = [
        *generate_overlapping_rows(8),
        *enumerate([*texts, build_repetitive_text(40), build_repetitive_text(39)], 400),
    ]
    assessed = quality.assess_quality(
        with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
            "n_words", F.lit("old")
        )
    )
    assert Counter(collect_sorted_rows(assessed, *BASE_COLUMNS)) == Counter(
        reference_metrics(*row) for row in rows
    )
    assert assessed.where("base_failed AND kept").isEmpty()
    assert_conflicting_columns_preserved(assessed.toArrow())


def test_line_reject_reason_returns_first_failed_rule(spark):
    expected_reasons = {
        SENTENCE: None,
        'He said "never."': None,
        "It rained. Then it cleared": None,
        "雨が降った。": None,
        "Pipe the output of one into the other with a | b and wait.": None,
        "Tickets cost $5 & up, or 10% less in advance.": None,
        f"{SENTENCE * 4} It was released under pressure.": None,
        " \t": None,
        "Home | About us | Contact.": "navigation",
        "Shop > Garden tools > Rakes": "navigation",
        "Read more...": "navigation",
        "Privacy policy | Terms of use": "navigation",
        "Copyright 2001. All Rights Reserved.": "boilerplate",
        "This site uses cookies.": "boilerplate",
        "cheap flights hotel deals example.com": "punctuation",
        "BUY!! NOW!! TODAY!!": "punctuation",
        "win$$$ big### prizes***.": "punctuation",
    }
    lines = create_df(spark, "line string", zip(expected_reasons))
    assert (
        dict(lines.select("line", quality.line_reject_reason(F.col("line"))).collect())
        == expected_reasons
    )


def test_filters_lines_then_drops_document_only_if_over_half_removed(spark):
    def with_junk_line(n_chars):
        return f"{SENTENCE}\n{'x' * n_chars}"

    texts = [
        f"Home | Shop\n{SENTENCE}\n\nAll rights reserved.\nThe end.",
        with_junk_line(66),
        with_junk_line(67),
        None,
        "",
    ]
    cleaned = quality.clean_documents(create_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(cleaned) == [
        (0, f"{SENTENCE}\n\nThe end."),
        (1, SENTENCE),
    ]
    assert quality.assess_quality(create_documents_df(spark, [])).isEmpty()


def test_verdicts_match_labels_without_python_udfs_or_shuffle(
    spark, data_folder, capsys
):
    sf_dir = str(data_folder / "sf0.01")
    verdicts = queries.quality_verdicts(spark, sf_dir)
    labelled = verdicts.join(read_table(spark, sf_dir, "labels"), "doc_id").where(
        "NOT base_failed"
    )
    pass_rate_by_label = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.1
    verdicts.explain()
    assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)
