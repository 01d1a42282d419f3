"""Small input tables covering the edge cases that their schemas allow.

All data here is synthetic, including the malformed response bodies and files.
"""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from tests.support import april, april_timestamp
from troyline.domain import BAR_SLOTS, FEATURES, SLOTS

_KINDS = ["bars", "target", "observations", "indicator"] * 10 + ["Bars", "other"]
_NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
_EDGE_CASE_NUMBERS = [" 1.5 ", "+2.", "-.5", "1e2", "1E-2", "007", "1" * 19]
_INVALID_NUMBERS = [
    ".",
    "",
    "NaN",
    "Infinity",
    "1d",
    "n/a",
    "1e999",
    "0x10",
    "1_0",
    "\t1",
    "١",
    "1.2.3",
    "- 1",
    "1e",
]
_INVALID_DATES = [
    "2002-02-30",
    "2002-4-1",
    " 2002-04-01",
    "2002-04-01T00",
    "04/01/2002",
    "latest",
    "",
]
_BAR_FIELDS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
_Y2K_START_DATE = date(1999, 12, 27)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of each input table, in random order."""
    rng = Random(seed)
    tables = {
        "series_manifest": _generate_manifest(rng),
        "payloads": _generate_payloads(rng),
        "observations": _generate_observations(rng),
        "staged_bars": _generate_staged_rows(rng, 6),
        "staged_values": _generate_staged_rows(rng, 1),
        "staged_files": _generate_csv_files(rng),
        "panel_members": _generate_panel_members(rng),
        "dataset_rows": _generate_dataset_rows(rng),
        "search_grids": _generate_param_grids(),
        "fold_predictions": _generate_fold_predictions(rng),
        "run_predictions": _generate_run_predictions(rng),
    }
    for name in ("payloads", "observations", "fold_predictions"):
        tables[name] += rng.choices(tables[name], k=len(tables[name]) // 5)
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _random_value(rng: Random) -> float | None:
    return (
        rng.choice(_NULL_AND_NON_FINITE_VALUES)
        if rng.random() < 0.2
        else rng.choice([0.0, -1.0, 1.5, 2.0, 100.0, 1e-7, 3.25])
    )


def _random_dates(
    rng: Random, start_date: date, n_days: int, kept: float = 0.85
) -> list[date]:
    """Sample each of ``n_days`` days from ``start_date`` with probability ``kept``, then duplicate some of them."""
    days = [start_date + timedelta(i) for i in range(n_days) if rng.random() < kept]
    return days + rng.sample(days, len(days) // 6)


def _generate_manifest(rng: Random) -> list[tuple]:
    names = [
        "oil",
        "High Yield",
        "café",
        "a/b=c",
        "50%",
        'say "x", y',
        " padded ",
        "007",
        "",
        "two\nlines",
        "金" * 300,
    ]
    lookbacks = [None, 0, 1, 10, 10, 80]
    return [
        (
            i,
            rng.choice(names),
            rng.choice("pq"),
            f"S{i}",
            kind,
            rng.choice(lookbacks),
            i % 3 == 0,
        )
        for i, kind in enumerate(_KINDS, -1)
    ]


def _generate_staged_rows(rng: Random, n_value_columns: int) -> list[tuple]:
    rows = []
    for series_id in range(-1, len(_KINDS) + 2):
        if series_id < 12:
            days = _random_dates(rng, april(-500), 526, kept=0.998)
        else:
            candidate_starts = [
                _Y2K_START_DATE,
                date(1969, 12, 25),
                april(-70),
                april(10),
                april(27),
            ]
            starts = rng.sample(candidate_starts, series_id % 4)
            days = [
                day
                for start in starts
                for day in _random_dates(rng, start, rng.choice([1, 8, 16, 70]))
            ]
        line_numbers = rng.sample(range(-5, 3 * len(days) + 5), len(days))
        rows += [
            (series_id, n, day, *[_random_value(rng) for _ in range(n_value_columns)])
            for n, day in zip(line_numbers, days)
        ]
    return rows


def _random_response_body(rng: Random, kind: str) -> str | None:
    def random_field_value() -> str | float | None:
        is_invalid = rng.random() < (0.01 if kind == "indicator" else 0.25)
        return rng.choice(
            [*_INVALID_NUMBERS, None]
            if is_invalid
            else [*_EDGE_CASE_NUMBERS, "2", "100.0", 3.25, 2]
        )

    start = rng.choice(
        [_Y2K_START_DATE, date(1999, 6, 1), april(-60), april(12), april(22), april(28)]
    )
    dates = [
        day.isoformat()
        for day in _random_dates(rng, start, rng.choice([0, 1, 6, 9, 9, 9]))
    ]
    dates += rng.sample(_INVALID_DATES, rng.random() < 0.1)
    rng.shuffle(dates)
    if kind in ("bars", "target"):
        bars = [
            f'"{day}": '
            + json.dumps(
                {name: random_field_value() for name in rng.sample(_BAR_FIELDS, 4)}
            )
            for day in dates
        ]
        body = (
            '{"Meta Data": {"2. Symbol": "é"}, "data": 5,\n"Time Series (Daily)": {'
            + ", ".join(bars)
            + "}}"
        )
    else:
        records = [
            {"date": day, "value": random_field_value(), "more": [1]} for day in dates
        ]
        body = json.dumps(
            {"data" if kind == "indicator" else "observations": records},
            indent=rng.choice([None, 2]),
        )
    invalid_bodies = [None, "", " \r\n\t", "<html>", body[:-1], body + "}", body + body]
    invalid_bodies += [f"[{body}]", "null", '{"Note": "later"}']
    return rng.choice(invalid_bodies) if rng.random() < 0.2 else f" {body}\n"


def _generate_payloads(rng: Random) -> list[tuple]:
    rows = []
    for series_id, kind in enumerate([*_KINDS, "bars"], -1):
        for _ in range(rng.choice([0, 1, 3, 6, 6])):
            batch_id, day = rng.choice([(-3, 26), (7, 29), (10, 30), (10, 32)])
            error = rng.choice(["status 503", ""]) if rng.random() < 0.1 else None
            body = _random_response_body(
                rng, kind if rng.random() < 0.95 else rng.choice(_KINDS)
            )
            rows.append(
                (
                    series_id,
                    batch_id,
                    april_timestamp(day, rng.randrange(2)),
                    body,
                    error,
                )
            )
    return [
        (payload_id, *row)
        for payload_id, row in zip(rng.sample(range(-9, 999), len(rows)), rows)
    ]


def _generate_observations(rng: Random) -> list[tuple]:
    fetch_times = [
        april_timestamp(25),
        april_timestamp(36),
        april_timestamp(36, 1),
        april_timestamp(140),
        datetime(2003, 4, 30, 23, 59),
        datetime(2003, 7, 1),
    ]
    rows = []
    for obs_id in range(-5, 1500):
        series_id = rng.choice([3, 3, 3, *range(8, 50, 2)])
        starts = [
            _Y2K_START_DATE,
            april(20),
            april(33),
            date(2003, 4, 27),
            date(2003, 6, 1),
        ]
        day = rng.choice(starts[series_id % 5 :]) + timedelta(rng.randrange(8))
        fetched_at = rng.choice(fetch_times)
        rows.append(
            (
                obs_id,
                series_id,
                1,
                fetched_at,
                day if rng.random() < 0.95 else None,
                _random_value(rng),
            )
        )
    return [
        *rows,
        (2000, 77, 1, april_timestamp(40), None, 1.0),
        (2001, 78, 1, april_timestamp(40), april(35), None),
    ]


def _generate_csv_files(rng: Random) -> list[tuple]:
    headers = [
        "date",
        "date,CPI",
        "date,a,a,",
        "date,x low,x open,x high-low",
        "Date,a",
        "date,cash_flow,High",
        "",
    ]
    paths = [
        "staging/a/gold.old.csv",
        "staging/b/café 1.csv",
        "plain",
        "staging/.hidden",
        "a.b/c",
        "dir/",
    ]
    rows = []
    for file_id in range(-1, 30):
        header = rng.choice(headers)
        field_values = rng.choice(
            [["1", "-20", ""], _EDGE_CASE_NUMBERS, [""], _INVALID_NUMBERS + ["2"]]
        )
        lines = [header]
        for day in _random_dates(rng, april(1), rng.choice([0, 3, 12])):
            date_field = (
                day.isoformat() if rng.random() < 0.9 else rng.choice(_INVALID_DATES)
            )
            n_values = max(0, header.count(",") + rng.choice([0, 0, 0, 0, 0, -1, 1]))
            lines += [
                ",".join([date_field, *rng.choices(field_values, k=n_values)]),
                *[""] * (rng.random() < 0.1),
            ]
        text = (
            rng.choice(["", "\n"])
            + rng.choice(["\n", "\r\n"]).join(lines)
            + rng.choice(["", "\n", "\r"])
        )
        rows.append((file_id, rng.choice(paths), text))
    return [*rows, (99, "empty.csv", "")]


def _generate_panel_members(rng: Random) -> list[tuple]:
    long_bar_series = [-1, 3, 7, 11]
    long_value_series = [0, 1, 2, 4, 5, 6]
    rows = [
        (
            panel_id,
            slot,
            rng.choice(long_bar_series if slot in BAR_SLOTS else long_value_series),
        )
        for panel_id in range(3)
        for slot in SLOTS
    ]
    for panel_id in range(3, 30):
        slots = rng.sample(
            [*SLOTS, "GDP", "gold_ema_30"], rng.choice([1, 2, 3, 12, 14])
        )
        rows += [
            (panel_id, slot, rng.choice([rng.randrange(12), rng.randrange(50)]))
            for slot in slots
        ]
    return [*rows, (0, "gold_ema_30", 5), (50, "copper_open", 1)]


def _generate_dataset_rows(rng: Random) -> list[tuple]:
    rows = []
    for dataset_id, size in enumerate(
        [1, 300, 301, 311, 312, 323, 324, 420, 480, 380], -1
    ):
        levels, ema, line_no = [rng.uniform(5, 50) for _ in FEATURES[1:]], None, 0
        for position in range(size):
            levels = [level + rng.gauss(0, 0.3) for level in levels]
            label = 300 + 10 * levels[FEATURES.index("silver_open")] + rng.gauss(0, 0.3)
            ema = label if ema is None else ema + (label - ema) * 2 / 31
            features = [
                (
                    rng.choice(_NULL_AND_NON_FINITE_VALUES)
                    if rng.random() < 0.01
                    else value
                )
                for value in (*levels, ema)
            ]
            if dataset_id == 6:
                features[0], features[1] = None, 0.1
            day = date(1995, 1, 1) + timedelta(2 * position)
            records = [(day, *features, label)]
            if position % 40 == 7:
                # Add a superseded record, and a date whose latest record overwrites the label with NaN.
                next_day = day + timedelta(1)
                records = [
                    (day, *reversed(features), -1.0),
                    *records,
                    (next_day, *features, label),
                    (next_day, *features, math.nan),
                ]
            rows += [
                (dataset_id, line_no + i, *record) for i, record in enumerate(records)
            ]
            line_no += len(records)
    return rows


def _generate_param_grids() -> list[tuple]:
    second_stage = [[1, 5], [0.7], [0.9], [0.4, None], [0.01], [0.5, 1.0], [0.1]]
    return [
        (0, [2], [0.1], [10], *second_stage),
        (3, [1, 1], [0.3], [10], [30], [0.3], [0.4], [0.4], [0.0], [0.0], [0.0]),
        (4, [], [0.1], [10], *second_stage),
        (5, [2], [0.3], [10], [None], *second_stage[1:]),
        (6, [1, None, 3], [0.3, 0.03], [20, 5], *second_stage),
        (7, [5], [0.3], [15], *second_stage),
        (99, [2], [0.1], [10], *second_stage),
    ]


def _generate_fold_predictions(rng: Random) -> list[tuple]:
    rows = []
    for search_id in range(12):
        for candidate_no in range(1, rng.randint(2, 5)):
            for fold in range(1, rng.choice([2, 4, 4, 4])):
                days = range(rng.randint(1, 3))
                rows += [
                    (
                        search_id,
                        candidate_no,
                        fold,
                        april(fold + i),
                        _random_value(rng),
                        _random_value(rng),
                    )
                    for i in days
                ]
    return rows + [
        (search_id, 9, *rest)
        for search_id, candidate_no, *rest in rows
        if candidate_no == 1
    ]


def _generate_run_predictions(rng: Random) -> list[tuple]:
    rows = []
    for run_id in range(14):
        test_start_date = april(rng.choice([0, 10, 10, 20, 99]))
        for line_no, day in enumerate(
            _random_dates(rng, april(1), rng.choice([1, 25, 60]))
        ):
            is_test = (day >= test_start_date) != (rng.random() < 0.05)
            rows.append(
                (
                    run_id,
                    line_no,
                    day,
                    is_test,
                    _random_value(rng),
                    _random_value(rng),
                    _random_value(rng),
                )
            )
    return rows
