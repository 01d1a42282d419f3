"""Tests for CSV export and import of series. The malformed files are synthetic."""

from pathlib import Path

import pytest

from tests.support import april, create_df, collect_sorted_rows
from troyline.plans.file_import import build_history_from_files, run_scan
from troyline.sources.csv_export import export_bars, export_values
from troyline.sources.csv_scan import write_files, read_files, read_listed_files
from troyline.sources.history import BARS_SCHEMA, VALUES_SCHEMA
from troyline.sources.store import StoredTable

MANIFEST = [
    (1, "café oil+", "feed", "S", "bars", 10, True),
    (2, "gold", "feed", "S", "target", 10, True),
]


def test_export_overwrites_with_one_sorted_file_with_header_per_series(spark, store):
    bars = [
        (1, april(2), 2.0, None, 1.0, 1.5, 900.0, None),
        (1, april(1), *[None] * 6),
        (2, april(1), *[1.0] * 6),
    ]
    for rows in (bars, bars[:2]):
        export_bars(
            create_df(spark, BARS_SCHEMA, rows),
            create_df(spark, "series_manifest", MANIFEST),
            store.table("csv"),
        )
    [file] = Path(store.table("csv").latest().folder).rglob("*.csv")
    assert file.parts[-3:-1] == ("series_id=1", "name=caf__oil_")
    assert file.read_text("utf-8").splitlines() == [
        "date,café oil+ open,café oil+ high,café oil+ low,café oil+ close,café oil+ volume,café oil+ high-low",
        "2002-04-01,,,,,,",
        "2002-04-02,2.0,,1.0,1.5,900.0,",
    ]


def test_value_export_header_uses_series_name_and_kind(spark, store):
    names = {
        "indicator": ' "rate", café',
        "target": "gold",
        "observations": " CPI ",
        "bars": "oil",
    }
    manifest = [
        (i, name, "feed", "S", kind, 10, True)
        for i, (kind, name) in enumerate(names.items())
    ]
    values = [(i, april(1), 0.1 + 0.2) for i in range(5)] + [(0, april(-20_000), None)]
    table = store.table("csv")
    exported_df = export_values(
        create_df(spark, VALUES_SCHEMA, values),
        create_df(spark, "series_manifest", manifest),
        table,
    )
    assert collect_sorted_rows(exported_df) == [
        (0, 0, ' "rate", café_%', "1947-06-28", None),
        (0, 1, ' "rate", café_%', "2002-04-01", 0.1 + 0.2),
        (1, 0, "gold open", "2002-04-01", 0.1 + 0.2),
        (2, 0, " CPI ", "2002-04-01", 0.1 + 0.2),
    ]
    [file] = Path(table.latest().folder, "series_id=1").rglob("*.csv")
    assert file.read_text() == "date,gold open\n2002-04-01,0.30000000000000004\n"


def test_malformed_lines_and_files_are_quarantined(spark, store):
    file_contents = [
        "date,a\n2002-04-01,1\n\n2002-04-31,2\r\n2002-04-02\n",
        "2002-04-01,1",
        "",
    ]
    files_df = create_df(
        spark,
        "staged_files",
        [(i, "same/name.csv", text) for i, text in enumerate(file_contents)],
    )
    values_df = run_scan(
        store, read_listed_files(files_df, write_files(files_df, store.table("files")))
    )
    assert collect_sorted_rows(values_df) == [(0, april(1), 2, "name", "a", 1.0)]
    assert collect_sorted_rows(
        store.table("line_quarantine").read_all(), "file_id", "line", "reason"
    ) == [
        (0, "2002-04-02", "wrong_cell_count"),
        (0, "2002-04-31,2", "bad_date"),
        (1, "2002-04-01,1", "unreadable_file"),
        (2, None, "unreadable_file"),
    ]


def test_missing_file_raises(spark, store, tmp_path):
    files_df = create_df(
        spark, "staged_files", [(1, "oil.csv", "date,a"), (2, "gold.csv", "date,a")]
    )
    data_dir = write_files(files_df.filter("file_id = 1"), store.table("files"))
    with pytest.raises(Exception, match="listed file is missing: gold.csv"):
        run_scan(store, read_listed_files(files_df, data_dir))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_files(spark, data_dir, str(tmp_path / "gold.csv"))


def test_history_import_matches_files_to_series_by_name(spark, store, tmp_path):
    manifest = [(1, "crude oil+", "feed", "S", "bars", 10, True), MANIFEST[1]]
    staging_dir = tmp_path / "staging"
    staging_dir.mkdir()
    (staging_dir / "crude oil+.csv").write_text(
        "date,x high-low,x low,x open\n2002-04-01,3,9,10\n"
    )
    (staging_dir / "gold.old.csv").write_text(
        "date,gold high,gold open\n2002-04-01,9,7\n2002-04-01,9,8\n"
    )
    (staging_dir / "unknown.csv").write_text("date,a\n2002-04-01,1\n")
    values_df = run_scan(store, read_files(spark, str(staging_dir)))
    history = build_history_from_files(
        values_df, create_df(spark, "series_manifest", manifest)
    )
    assert collect_sorted_rows(history.bars) == [
        (1, april(1), 10.0, None, 9.0, None, None, 3.0)
    ]
    assert collect_sorted_rows(history.values) == [(2, april(1), 8.0)]


def test_export_writes_one_file_per_series_and_reads_back_without_shuffle(
    spark, store, capsys
):
    bars_df = create_df(
        spark, BARS_SCHEMA, [(1, april(day), *[1.0] * 6) for day in (2, 1)]
    )
    table = store.table("csv")
    export_bars(bars_df, create_df(spark, "series_manifest", MANIFEST), table).explain()
    assert "Exchange" not in capsys.readouterr().out
    assert (
        sum(
            path.is_file()
            for path in Path(table.latest().folder, "series_id=1").rglob("*")
        )
        == 1
    )


def test_export_is_identical_on_mounted_and_hadoop_filesystems(
    spark, store, monkeypatch
):
    names = ["plain", ' "a",\nb ', "back\\slash é", ""]
    manifest = [
        (i, name, "feed", "S", "observations", 10, True) for i, name in enumerate(names)
    ]
    values = [
        (i, april(day), value)
        for i in range(len(names))
        for day, value in ((2, 1e-9), (1, None))
    ]

    def export_and_read_files(table):
        exported_df = export_values(
            create_df(spark, VALUES_SCHEMA, values),
            create_df(spark, "series_manifest", manifest),
            table,
        )
        expected_rows = [(0, "2002-04-01", None), (1, "2002-04-02", 1e-9)]
        assert collect_sorted_rows(exported_df) == [
            (i, row_no, name, *fields)
            for i, name in enumerate(names)
            for row_no, *fields in expected_rows
        ]
        return {
            file.parts[-3:-1]: file.read_bytes()
            for file in Path(table.latest().folder).rglob("*.csv")
        }

    mounted_files = export_and_read_files(store.table("mounted"))
    monkeypatch.setattr(StoredTable, "mounted_path", lambda table, folder: None)
    assert (
        len(mounted_files) == len(names)
        and export_and_read_files(store.table("remote")) == mounted_files
    )
