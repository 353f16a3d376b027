"""Raw day files, and jobs over past fetches.  All file texts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from epiframe.plans import history, rollups
from epiframe.plans.day_files import column_types, csv_day_file_ingest, unreadable_files
from epiframe.sources.day_files import day_file_rows, read_day_files
from epiframe.sources.reports import clean_reports

CURRENT = "Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered"
FILES = [
    (1, "06-01-2020.csv", f'﻿{CURRENT}\r\n"Bay, ""North""",Atlantis,2020-06-02 04:00:00,1.5,-2,10, 1 ,NA\r\n\r\n'
                          '"Two\nLines",Atlantis,2020-06-02 04:00:00,,,12.0,x,3,surplus\r\n,Lemuria'),
    (2, "02-01-2020.csv", "Confirmed,Country/Region,Province/State,Deaths,Recovered,Lat\n7, Atlantis ,,0,1,5\n"),
    (3, "02-30-2020.csv", f"{CURRENT}\na,b,,1,2,3,4,5\n"),
    (4, "x06-01-2020.csv", ""),
    (5, "06-01-2020.csv", "﻿ \r\n"),
    (6, "06-03-2020.csv", "<html>not found</html>"),
    (7, "06-01-2020.csv", "Province_State,Country/Region,Province/State,Confirmed,Deaths,Recovered\n"),
]
SCHEMA = "file_id long, file_name string, content string"


def test_rows_of_usable_files(spark):
    rows = clean_reports(day_file_rows(spark.createDataFrame(FILES, SCHEMA)))
    june, february = dt.date(2020, 6, 1), dt.date(2020, 2, 1)
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([
        ("Atlantis", 'Bay, "North"', 10.0, 1.0, None, june, 1.5, -2.0),
        ("Atlantis", "Two\nLines", 12.0, None, 3.0, june, None, None),
        ("Lemuria", None, None, None, None, june, None, None),
        ("Atlantis", None, 7.0, 0.0, 1.0, february, None, None),
    ], key=str)


def test_reasons_of_unreadable_files(spark):
    found = unreadable_files(spark.createDataFrame(FILES, SCHEMA)).orderBy("file_id").collect()
    assert [(r.file_id, r.reason, r.day_lost) for r in found] == [
        (3, "name", None), (4, "name", None), (5, "empty", False), (6, "columns", True), (7, "columns", False)]


def test_column_types(spark):
    found = {r.column: tuple(r)[1:] for r in column_types(spark.createDataFrame(FILES, SCHEMA)).collect()}
    june, february = dt.date(2020, 6, 1), dt.date(2020, 2, 1)
    assert found["Confirmed"] == (2, february, june, 3, 3, "number")
    assert found["Deaths"] == (2, february, june, 3, 2, "text")
    assert found["Last_Update"] == (1, june, june, 2, 0, "timestamp")
    assert found["Province/State"] == (1, february, february, 0, 0, None)
    assert len(found) == 10


def test_files_of_a_folder(spark, tmp_path):
    (tmp_path / "06-01-2020.csv").write_bytes(FILES[0][2].encode())
    assert [tuple(r)[1:] for r in read_day_files(spark, str(tmp_path)).collect()] == [FILES[0][1:]]


def test_a_folder_is_ingested_like_the_table(spark, odd_dir, tmp_path):
    files = spark.read.parquet(f"{odd_dir}/day_files.parquet").collect()
    for f in files:
        # Files may share a name, so each lies in a folder of its own.
        (tmp_path / str(f.file_id)).mkdir()
        (tmp_path / str(f.file_id) / f.file_name.replace("/", "_")).write_bytes(f.content.encode())
    table, folder = csv_day_file_ingest(spark, odd_dir), csv_day_file_ingest(spark, odd_dir, str(tmp_path))
    assert table.count() == folder.count() > 0
    assert table.exceptAll(folder).isEmpty()


def test_versions_of_totals(spark):
    at = [dt.datetime(2020, 6, d) for d in range(1, 6)]
    day = dt.date(2020, 6, 1)
    rows = [("f", at[0], "A", day, 1.0), ("f", at[0], "A", day, 2.0), ("f", at[1], "A", day, 3.0), ("f", at[2], "A", day, 4.0),
            ("f", at[3], "B", day, None), ("f", at[4], "A", day, 4.0), ("f", at[4], "B", day, 0.0)]
    found = history.total_versions(spark.createDataFrame(
        rows, "source_file string, fetched_at timestamp, country string, ds date, confirmed double"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("A", day, 3.0, at[0], at[2]), ("A", day, 4.0, at[2], at[3]), ("A", day, 4.0, at[4], None), ("B", day, 0.0, at[3], None)], key=str)


def test_open_versions_are_the_current_totals(spark, odd_dir):
    newest = history.country_total_versions(spark, odd_dir).where("valid_to is null").select("country", "ds", "confirmed")
    totals = rollups.country_daily_totals(spark, odd_dir).select("country", "ds", "confirmed")
    assert newest.exceptAll(totals).isEmpty() and totals.exceptAll(newest).isEmpty()
