"""Test parsing of numbers, dates and provider responses. All bodies, including the corrupted ones, are synthetic."""

import json
from datetime import date
from random import Random

from pyspark.sql import functions as F

from tests.support import april, april_timestamp, create_df, collect_sorted_rows
from troyline.functions.parsing import is_json, parse_date, parse_number
from troyline.sources.payloads import (
    check_payloads,
    get_rejected_responses,
    parse_entries,
)

RATES_JSON = '{"data": [{"date": "2002-04-02", "value": "1.5"}, {"date": "2002-04-01", "value": 2e0}], "é": [null, true]}'


def apply_to_texts(spark, column_func, texts):
    df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", column_func(F.col("text"))).collect())


def run_payload_validation(spark, *payloads):
    """Validate ``(kind, body, fetch_error)`` tuples, each assigned to its own series and delivered twice."""
    manifest = [
        (i, "name", "feed", "S", kind, 10, False)
        for i, (kind, _, _) in enumerate(payloads)
        if kind
    ]
    rows = [
        (i, i, 1, april_timestamp(26), body, error)
        for i, (_, body, error) in enumerate(payloads)
    ]
    return check_payloads(
        create_df(spark, "payloads", rows * 2),
        create_df(spark, "series_manifest", manifest),
    )


def test_parse_number_accepts_only_plain_finite_numbers(spark):
    expected = {
        "1000.0": 1000.0,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "2.": 2.0,
        "1E+3": 1000.0,
        "1e-999": 0.0,
    }
    expected |= dict.fromkeys(
        ["", ".", "NaN", "Infinity", "1d", "1f", "n/a", "1,204.50", "1e999", None]
    )
    expected |= dict.fromkeys(["1\n", "\t1", "١"])
    assert apply_to_texts(spark, parse_number, expected) == expected


def test_parse_date_accepts_only_valid_iso_dates(spark):
    expected = {
        "2000-02-29": date(2000, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    expected |= dict.fromkeys(["1900-02-29", "2002-13-01", "0000-01-01", None])
    expected |= dict.fromkeys(["2002-4-1", "2002-04-01 ", "2002-04-01\n"])
    assert apply_to_texts(spark, parse_date, expected) == expected


def test_is_json_matches_strict_parser_on_corrupted_bodies(spark):
    def is_well_formed(text):
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    rng = Random(0)
    texts = {RATES_JSON[:end] for end in range(len(RATES_JSON) + 1)} | {
        "1, 2",
        "1]",
        "NaN",
        "{'a': 1}",
        "[1,]",
        '{"a":1,"a":2}',
    }
    for _ in range(3000):
        offset = rng.randrange(len(RATES_JSON) + 1)
        texts.add(
            RATES_JSON[:offset]
            + "".join(rng.choices('{}[]",:\\ \n01.e-x', k=rng.randrange(3)))
            + RATES_JSON[offset + 1 :]
        )
    assert apply_to_texts(spark, is_json, texts) == {
        text: is_well_formed(text) for text in texts
    }


def test_verdict_reports_first_validation_failure(spark):
    cases = {
        ("indicator", RATES_JSON, None): "ok",
        (None, RATES_JSON, "status 503"): "unknown_series",
        ("Indicator", RATES_JSON, None): "unknown_series",
        ("indicator", None, ""): "fetch_error",
        ("indicator", " \r\n\t", None): "empty_body",
        ("indicator", RATES_JSON + " and more", None): "not_json",
        ("indicator", "[" * 100_000, None): "not_json",
        ("indicator", "\0\0" + RATES_JSON, None): "not_json",
        (
            "indicator",
            RATES_JSON.replace("null", '"\\ud800", 1e99999999999'),
            None,
        ): "ok",
        ("observations", RATES_JSON, None): "no_entries",
        (
            "indicator",
            '{"data": {"date": "2002-04-01", "value": "1"}}',
            None,
        ): "no_entries",
        ("bars", '{"Time Series (Daily)": [{"1. open": "1"}]}', None): "no_entries",
        ("bars", '{"Time Series (Daily)": {}}', None): "no_entries",
        (
            "indicator",
            '{"data": [{"date": "2002-04-01", "value": "."}, {"value": "1"}]}',
            None,
        ): "bad_date",
        ("observations", '{"observations": [null]}', None): "bad_date",
        (
            "indicator",
            '{"data": [{"date": "1970-01-01"}, {"date": "1970-01-01", "value": "1"}]}',
            None,
        ): "bad_value",
        ("observations", '{"observations": [{"date": "1970-01-01"}]}', None): "ok",
    }
    responses_df = run_payload_validation(spark, *cases)
    assert collect_sorted_rows(responses_df, "payload_id", "verdict") == list(
        enumerate(cases.values())
    )
    assert collect_sorted_rows(
        get_rejected_responses(responses_df), "payload_id", "body"
    ) == [
        (i, body)
        for i, ((_, body, _), verdict) in enumerate(cases.items())
        if verdict != "ok"
    ]


def test_duplicate_dates_keep_last_entry_without_merging_fields(spark):
    body = """{"Meta Data": {"1. Information": "daily"}, "Time Series (Daily)": {
        "2002-04-02": {"1. open": "9", "2. high": "9", "3. low": "9"},
        "2002-04-01": {"1. open": 10, "2. high": "12.0", "3. low": " 9e0 ", "5. volume": "1000"},
        "2002-04-02": {"1. open": "1", "2. high": "n/a"}}}"""
    entries_df = parse_entries(run_payload_validation(spark, ("bars", body, None)))
    assert collect_sorted_rows(
        entries_df, "obs_date", "open_price", "low_price", "volume", "high_low"
    ) == [
        (april(1), 10.0, 9.0, 1000.0, 3.0),
        (april(2), 1.0, None, None, None),
    ]
