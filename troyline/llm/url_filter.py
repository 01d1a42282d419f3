"""Classify URLs with hand-written rules, falling back to a tree of path templates learned for each host.

Numbers and ids in a path are replaced with wildcards. Each host's tree is then merged top-down: branches whose
labels don't differ significantly from their siblings' collapse into one ``*`` branch, and the rest are merged with
siblings of similar purity. Merged branches pool their subtrees, which gives the next level a larger label sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troyline.functions.binding import let
from troyline.llm.frames import nest_row, materialize, unnest_row
from troyline.llm.hot_keys import HotKeys
from troyline.llm.quality import is_noisy
from troyline.operators.skew import with_group_aggregates

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Hashes and UUIDs: a long run of hex digits and dashes containing at least one letter and one digit.
_HEX_ID_PATTERN = r"(?i)(?<![\w-])(?=[\d-]*+[a-f])(?=[a-f-]*+\d)[a-f\d-]{8,}+(?!\w)"
_HTML_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"
)
_HTML_ENTITY_PATTERN = r"&(?!(?:amp|lt|gt);)#?\w+;"
_NOT_SIGNIFICANT_BAND = -1


@dataclass(frozen=True)
class Rule:
    """A verdict for the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning and scoring path templates.

    A branch that differs from its siblings by more than ``z_score`` standard errors is merged within one of ``bands``
    equal-width purity bins. Segments beyond ``depth`` collapse into ``**``. Template purity is smoothed towards host
    purity, and host purity towards corpus purity, each with a prior weight of ``smoothing`` labels. Templates with
    purity below ``min_purity`` are blocked.
    """

    z_score: float = 3.0
    bands: int = 5
    depth: int = 8
    smoothing: float = 5.0
    min_purity: float = 0.5


def classify_urls(
    pages: DataFrame,
    is_good: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add the ``host``, ``path``, longest matching ``rule``, ``verdict``, ``template`` and ``purity`` of each ``url``.

    ``is_good`` is the page's label, or null for pages that only need classifying. With no labels at all, purity is 1.
    The verdict is ``allow`` or ``block``; ties in rule length are broken by rule order. A URL that is null or lacks
    ``://`` gets an empty host and path, and long URLs are not truncated. Duplicate rows each count as a label and each
    get a verdict; ``page_id``, if present, salts duplicate URLs across tasks. Existing columns with the same names are
    overwritten, and empty input produces empty output.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    host = F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    page_hash = F.xxhash64("url", *{"page_id"}.intersection(pages.columns)).alias(
        "page"
    )
    urls = nest_row(
        pages,
        page_hash,
        host.alias("host"),
        path.alias("path"),
        is_good.alias("is_good"),
    )
    urls = urls.withColumn("shape", _normalize_path(F.col("path"), settings.depth))
    leaf_keys = ["host", "shape"]
    counts = [
        F.count("*").alias("count"),
        F.count("is_good").alias("labelled"),
        F.count_if("is_good").alias("good"),
    ]
    templates = materialize(
        _with_purity(
            _with_templates(urls.groupBy(*leaf_keys).agg(*counts), settings), settings
        )
    )

    # Matching rules after the join would prevent Spark from pruning unused page columns before the shuffle.
    scored = HotKeys.of(templates, leaf_keys).join(
        urls.withColumn("fit", _match_longest_rule(rules)), templates, leaf_keys, "page"
    )
    learned_verdict = F.when(F.col("purity") < settings.min_purity, "block").otherwise(
        "allow"
    )
    return unnest_row(
        scored,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("fit.rule"),
        verdict=F.coalesce("fit.verdict", learned_verdict),
        template=F.col("template"),
        purity=F.col("purity"),
    )


def is_prose(html: Column, max_noise_percent: int = 5) -> Column:
    """Label a page by whether its visible text has a low symbol ratio. Returns null if ``html`` is null."""
    return ~is_noisy(
        F.regexp_replace(html, f"{_HTML_MARKUP_PATTERN}|{_HTML_ENTITY_PATTERN}", " "),
        max_noise_percent,
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<rule string, verdict string>"))


def _normalize_path(path: Column, max_depth: int) -> Column:
    """Split a path into segments, replacing ids and numbers with wildcards."""
    escaped = F.replace(
        F.replace(path, F.lit("*"), F.lit("%2A")), F.lit("{"), F.lit("%7B")
    )
    normalized = F.regexp_replace(
        F.regexp_replace(escaped, _HEX_ID_PATTERN, "{id}"), r"(?<!%|%\w)\d+", "{n}"
    )
    return let(
        F.array_remove(F.split(normalized, "/"), ""),
        lambda parts: F.when(F.size(parts) <= max_depth, parts).otherwise(
            F.array_append(F.slice(parts, 1, max_depth), "**")
        ),
    )


def _with_totals(
    rows: DataFrame, keys: Sequence[str], prefix: str, salt_col: str
) -> DataFrame:
    totals = [
        F.sum(column).alias(f"{prefix}_{column}") for column in ("labelled", "good")
    ]
    return with_group_aggregates(rows, keys, totals, F.lit(True), salt_col, "inner")


def _with_templates(path_stats: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add a ``template`` column, built by appending one segment per tree level."""
    path_stats = materialize(path_stats.withColumn("template", F.lit("")))
    branch_keys = ["host", "template", "segment"]
    for level in range(path_stats.agg(F.max(F.size("shape"))).first()[0] or 0):
        with_segment = path_stats.withColumn("segment", F.get("shape", level))
        sums = [F.sum(column).alias(column) for column in ("labelled", "good")]
        branch_names = _merge_branches(
            with_segment.filter(F.col("segment").isNotNull())
            .groupBy(*branch_keys)
            .agg(*sums),
            settings,
        )
        extended = with_segment.join(branch_names, branch_keys, "left").withColumn(
            "template", F.concat_ws("/", "template", "name")
        )
        path_stats = materialize(extended.drop("segment", "name"))
    return path_stats


def _merge_branches(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each branch at one tree level to the ``name`` of the branch it is merged into."""
    branch_stats = _with_totals(branches, ["host", "template"], "all", "segment")
    labelled, good, all_labelled, all_good = (
        F.col(name) * 1.0 for name in ("labelled", "good", "all_labelled", "all_good")
    )
    # Two-proportion z-test of a branch against its siblings, cross-multiplied to avoid division by zero.
    numerator = all_labelled * (good * all_labelled - labelled * all_good) ** 2
    is_significant = numerator > settings.z_score**2 * labelled * (
        all_labelled - labelled
    ) * all_good * (all_labelled - all_good)
    band = F.when(
        is_significant,
        F.least(F.floor(settings.bands * good / labelled), F.lit(settings.bands - 1)),
    )
    banded = branch_stats.withColumn("band", band.otherwise(_NOT_SIGNIFICANT_BAND))

    range_aggs = [F.min("segment").alias("first"), F.max("segment").alias("last")]
    merged = with_group_aggregates(
        banded,
        ["host", "template", "band"],
        range_aggs,
        F.lit(True),
        "segment",
        "inner",
    )
    name = (
        F.when(F.col("first") == F.col("last"), F.col("segment"))
        .when(F.col("band") == _NOT_SIGNIFICANT_BAND, "*")
        .otherwise(F.concat(F.lit("{"), "first", F.lit(".."), "last", F.lit("}")))
    )
    return merged.select("host", "template", "segment", name.alias("name"))


def _with_purity(path_stats: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return each normalized path's page ``count``, ``template`` and ``purity`` (smoothed fraction of good labels)."""
    purity = F.lit(
        path_stats.agg(
            F.coalesce(F.try_divide(F.sum("good"), F.sum("labelled")), F.lit(1.0))
        ).first()[0]
    )
    for prefix, keys in (("host", ["host"]), ("template", ["host", "template"])):
        path_stats = _with_totals(path_stats, keys, prefix, "shape")
        smoothed_count = F.col(f"{prefix}_labelled") + settings.smoothing
        purity = F.coalesce(
            F.try_divide(
                F.col(f"{prefix}_good") + settings.smoothing * purity, smoothed_count
            ),
            purity,
        )
    return path_stats.select(
        "host", "shape", "count", "template", purity.alias("purity")
    )
