"""Quality filtering: drop non-prose lines, then drop documents that lost too much text as a result.

All rules are row-level built-in expressions, so there is no shuffle and no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troyline.functions.binding import let
from troyline.llm.frames import (
    WORD_PATTERN,
    nest_row,
    index_range,
    text_or_empty,
    unnest_row,
)

LINE_REJECT_REASONS = ("navigation", "boilerplate", "punctuation")

_SYMBOL_PATTERN = r"[#*$%&|<>]+"
_NOISE_PATTERN = rf"{_SYMBOL_PATTERN}|[!?]{{2,}}"
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？]"""
_MENU_SEPARATOR_PATTERN = r"[|•·›]| [>»] "
# Lines that contain only a navigation link label.
_MENU_LABEL_PATTERN = r"(?i)^\W*(?:home|menu|log ?in|sign (?:in|up)|(?:next|previous) page|read more|back to top)\W*$"
# Phrases found in legal notices, banners and placeholder text.
_BOILERPLATE_PATTERN = (
    r"(?i)all rights reserved|©|(?:licensed|released) under|terms of (?:use|service)|(?:privacy|cookie) policy"
    r"|uses? cookies|enable javascript|subscribe to our|lorem ipsum"
)
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the line-level and document-level quality rules."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_percent: int = 50
    max_noise_percent: int = 15
    max_menu_item_words: int = 3
    max_notice_chars: int = 200


def assess_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add metrics for the original text, the line filtering results, and a pass/fail flag to ``docs``.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, and ``n_repeat_words`` (words in repeated 5-grams).
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``navigation_lines``, ``boilerplate_lines``, ``punctuation_lines``: removed line counts by first reject reason.
    - ``cleaned_text``, and ``lost_chars``, the total length of the removed lines.
    - ``kept``: not ``base_failed``, and at most ``max_lost_percent`` of the characters were removed.

    Each row is evaluated in full and independently, regardless of its id or any duplicates. A null text is treated
    as empty and fails the minimum word count. A value exactly at a threshold passes. These columns overwrite any of
    the same name, and empty input returns no rows.
    """
    assessed = _evaluate_quality_rules(docs, thresholds)
    return unnest_row(
        assessed, **{name: F.col(name) for name in assessed.columns if name != "row"}
    )


def clean_documents(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their original columns and the cleaned text as ``text``."""
    return unnest_row(
        _evaluate_quality_rules(docs, thresholds).filter("kept"),
        text=F.col("cleaned_text"),
    )


def line_reject_reason(
    line: Column, thresholds: QualityThresholds = QualityThresholds()
) -> Column:
    """Return the first of ``LINE_REJECT_REASONS`` that applies to a line, or null. Blank lines are never rejected."""
    is_menu = let(
        F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN)),
        lambda n_separators: (n_separators > 0)
        & (
            F.regexp_count(line, F.lit(WORD_PATTERN)) - n_separators
            <= thresholds.max_menu_item_words * (n_separators + 1)
        ),
    )
    is_short = F.length(line) <= thresholds.max_notice_chars
    return (
        F.when(~line.rlike(WORD_PATTERN), F.lit(None))
        .when(is_menu | (is_short & line.rlike(_MENU_LABEL_PATTERN)), "navigation")
        .when(is_short & line.rlike(_BOILERPLATE_PATTERN), "boilerplate")
        .when(
            ~line.rlike(_SENTENCE_END_PATTERN)
            | is_noisy(line, thresholds.max_noise_percent),
            "punctuation",
        )
    )


def is_noisy(text: Column, threshold_pct: int) -> Column:
    """Check whether symbols and repeated punctuation such as ``!!`` exceed ``threshold_pct`` percent of the text."""
    return 100 * _count_matched_chars(text, _NOISE_PATTERN) > threshold_pct * F.length(
        text
    ).cast("bigint")


def _evaluate_quality_rules(
    docs: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    # Use generators (inline) so that a downstream filter on the result does not recompute the metrics.
    text = F.col("text")
    with_metrics = nest_row(docs, text_or_empty()).select(
        "*", F.inline(F.array(_compute_text_metrics(text)))
    )
    cleaned = with_metrics.select(
        "*", F.inline(F.array(_apply_line_rules(text, thresholds)))
    )
    too_short = F.col("n_words") < thresholds.min_words
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    too_much_removed = 100 * F.col(
        "lost_chars"
    ) > thresholds.max_lost_percent * F.length(text).cast("bigint")
    flagged = cleaned.withColumn("base_failed", too_short | too_repetitive)
    return flagged.withColumn("kept", ~F.col("base_failed") & ~too_much_removed).drop(
        "text"
    )


def _count_matched_chars(text: Column, pattern: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast(
        "bigint"
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _compute_text_metrics(text: Column) -> Column:
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda words: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("bigint").alias("word_chars"),
            _count_matched_chars(text, _SYMBOL_PATTERN).alias("n_symbols"),
            let(nonblank_lines, _count_duplicates).cast("bigint").alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. The sort is skipped for texts that have none."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(start - F.get(starts, i - 1), ngram_size),
            )
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
        )
        return F.when(_count_duplicates(ngrams) == 0, 0).otherwise(
            let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words)
        )

    ngram_size = F.lit(_REPEAT_WINDOW)
    starts = index_range(0, F.size(words) - ngram_size + 1)
    return let(
        F.transform(
            starts,
            lambda i: F.concat_ws(" ", *[words[i + k] for k in range(_REPEAT_WINDOW)]),
        ),
        count_from_ngrams,
    )


def _apply_line_rules(text: Column, thresholds: QualityThresholds) -> Column:
    def classify_line(line: Column) -> Column:
        return F.struct(
            line.alias("line"), line_reject_reason(line, thresholds).alias("fault")
        )

    def count_rejected(lines: Column, reason: str) -> Column:
        return F.size(F.filter(lines, lambda entry: entry["fault"] == reason)).alias(
            f"{reason}_lines"
        )

    def summarize(lines: Column) -> Column:
        accepted = F.filter(lines, lambda entry: entry["fault"].isNull())
        rejected = F.filter(lines, lambda entry: entry["fault"].isNotNull())
        return F.struct(
            *[count_rejected(lines, reason) for reason in LINE_REJECT_REASONS],
            F.concat_ws("\n", accepted["line"]).alias("cleaned_text"),
            _array_sum(
                F.transform(rejected, lambda entry: F.length(entry["line"]))
            ).alias("lost_chars"),
        )

    return let(F.transform(F.split(text, "\n"), classify_line), summarize)
