"""Validate and flatten raw provider responses.

``check_payloads`` parses each body once. Downstream functions take its output as ``responses``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troyline.domain import (
    BARS,
    INDICATOR,
    KINDS,
    OBSERVATIONS,
    OBSERVATION_KEYS,
    SERIES_KEYS,
    TARGET,
)
from troyline.functions.parsing import (
    is_blank,
    is_json,
    parse_json_field,
    parse_date,
    parse_number,
)
from troyline.operators.dedupe import keep_last
from troyline.operators.skew import salted_join_distinct
from troyline.sources.tables import SCHEMAS

# Provider response formats: the JSON key that holds each kind's entries, the price bar fields, and the
# missing-value marker.
_RATE_COLLECTION = "data"
_OBSERVATION_COLLECTION = "observations"
_BAR_COLLECTION = "Time Series (Daily)"
_BAR_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")
_MISSING_VALUE_MARKER = "."

# Entries of all kinds share one schema. For bars, "value" holds the opening price.
_ENTRY_FIELDS = ("value", "high", "low", "close", "volume")

# Sort keys that order payloads from oldest to newest.
RECENCY_COLUMNS = ["fetched_at", "payload_id"]

REJECTED_SCHEMA = f"{SCHEMAS['payloads']}, verdict string"


def is_usable() -> Column:
    """Return a predicate for responses that passed validation and may update stored history."""
    return F.col("verdict") == "ok"


def check_payloads(payloads: DataFrame, manifest: DataFrame) -> DataFrame:
    """Validate payloads, returning one row each with its manifest settings, a ``verdict`` and parsed ``entries``.

    Valid payloads have the verdict ``ok``, a null ``body`` and entries sorted by date, keeping the last per date.
    Invalid payloads keep their body and have null entries; their verdict names the first failed check.
    """
    return _join_and_validate(payloads, manifest, "left")


def check_matching_payloads(payloads: DataFrame, manifest: DataFrame) -> DataFrame:
    """Validate like ``check_payloads`` against a subset of the manifest, skipping payloads of other series."""
    return _join_and_validate(payloads, manifest, "inner")


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the invalid responses with their original payload columns and verdict."""
    return responses.filter(~is_usable()).select(
        "payload_id",
        "series_id",
        "batch_id",
        "fetched_at",
        "body",
        "fetch_error",
        "verdict",
    )


def parse_entries(responses: DataFrame) -> DataFrame:
    """Return one row per valid response and date, parsing each entry as both a scalar value and a price bar.

    ``value_state`` is ``number``, ``missing`` (omitted or marked as missing by the provider) or ``unreadable``
    (failed to parse). Select only the columns you need; the rest are pruned and never computed.
    """
    raw_value = F.col("value")
    entries = responses.select(
        "series_id", "kind", *RECENCY_COLUMNS, F.inline("entries")
    )
    parsed = entries.withColumns(
        {
            "obs_value": parse_number(raw_value),
            "high_price": parse_number(F.col("high")),
            "low_price": parse_number(F.col("low")),
            "close_price": parse_number(F.col("close")),
            "volume": parse_number(F.col("volume")),
        }
    )
    state = (
        F.when(F.col("obs_value").isNotNull(), "number")
        .when(raw_value.isNull() | (raw_value == _MISSING_VALUE_MARKER), "missing")
        .otherwise("unreadable")
    )
    derived_cols = {
        "open_price": F.col("obs_value"),
        "high_low": F.col("high_price") - F.col("low_price"),
    }
    return parsed.withColumns({**derived_cols, "value_state": state}).drop(
        "position", "value", "high", "low", "close"
    )


def get_latest_entries(responses: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` for each series and date from the latest valid response containing that date."""
    return keep_last(
        parse_entries(responses).select(*OBSERVATION_KEYS, *RECENCY_COLUMNS, *columns),
        OBSERVATION_KEYS,
        RECENCY_COLUMNS,
    )


def _join_and_validate(payloads: DataFrame, manifest: DataFrame, how: str) -> DataFrame:
    body, entries = F.col("body"), F.col("entries")
    # Wrap parsing in a generator so the optimizer doesn't re-evaluate it in downstream filters.
    parsed_body = F.inline(
        F.transform(
            F.array(_parse_sorted_entries(body)),
            lambda parsed: F.struct(
                (parsed.isNotNull() | is_json(body)).alias("is_json"),
                parsed.alias("entries"),
            ),
        )
    )
    has_bad_value = F.exists(
        entries, lambda entry: parse_number(entry["value"]).isNull()
    )
    verdict = (
        F.when(F.col("kind").isNull() | ~F.col("kind").isin(*KINDS), "unknown_series")
        .when(F.col("fetch_error").isNotNull(), "fetch_error")
        .when(is_blank(body), "empty_body")
        .when(~F.col("is_json"), "not_json")
        .when(F.get(entries, 0).isNull(), "no_entries")
        .when(F.get(entries, 0)["obs_date"].isNull(), "bad_date")
        .when((F.col("kind") == INDICATOR) & has_bad_value, "bad_value")
        .otherwise("ok")
    )
    last_per_date = F.filter(
        entries,
        lambda entry, i: ~entry["obs_date"].eqNullSafe(
            F.get(entries, i + 1)["obs_date"]
        ),
    )
    return (
        # Besides deduplicating, the salted join spreads the payloads of frequently fetched series across all tasks.
        salted_join_distinct(
            payloads,
            manifest.drop("series_name", "symbol"),
            SERIES_KEYS,
            "payload_id",
            how,
        )
        .select("*", parsed_body)
        .withColumn("verdict", verdict)
        .withColumns(
            {
                "entries": F.when(is_usable(), last_per_date),
                "body": F.when(~is_usable(), body),
            }
        )
        .drop("is_json")
    )


def _parse_sorted_entries(body: Column) -> Column:
    """Parse a body's entries and sort them by date, then position. Missing or invalid dates sort first."""
    kind = F.col("kind")
    return F.sort_array(
        F.when(kind.isin(BARS, TARGET), _parse_bar_entries(body))
        .when(
            kind == OBSERVATIONS, _parse_record_entries(body, _OBSERVATION_COLLECTION)
        )
        .when(kind == INDICATOR, _parse_record_entries(body, _RATE_COLLECTION))
    )


def _parse_bar_entries(body: Column) -> Column:
    fields_ddl = ", ".join(f"`{field}` string" for field in _BAR_FIELDS)
    bars = F.map_entries(
        parse_json_field(body, _BAR_COLLECTION, f"map<string, struct<{fields_ddl}>>")
    )
    return F.transform(
        bars,
        lambda bar, i: _build_entry(
            bar["key"], i, *[bar["value"][field] for field in _BAR_FIELDS]
        ),
    )


def _parse_record_entries(body: Column, collection: str) -> Column:
    records = parse_json_field(
        body, collection, "array<struct<date string, value string>>"
    )
    return F.transform(
        records, lambda record, i: _build_entry(record["date"], i, record["value"])
    )


def _build_entry(date_text: Column, position: Column, *raw_values: Column) -> Column:
    values_by_field = dict(zip(_ENTRY_FIELDS, raw_values))
    fields = [
        values_by_field.get(name, F.lit(None).cast("string")).alias(name)
        for name in _ENTRY_FIELDS
    ]
    return F.struct(
        parse_date(date_text).alias("obs_date"), position.alias("position"), *fields
    )
