"""Whole CSV day files held as text, one row per file, whatever their header layout.

Rows and fields are split with built-in regular expressions that respect quotes,
and columns are found by name in each file's own first line.  A file that cannot
be used gets a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import date_from_file_name, trim_unicode
from .reports import COUNT_FIELDS, REPORT_DAY

#: A record ends at a line break outside quotes; a field also ends at a comma outside quotes.
RECORD = r'((?:[^"\r\n]++|"[^"]*+")++)'
FIELD = r',((?:[^",]++|"[^"]*+")*+)'

CURRENT_COLUMNS = {"country_region": "Country_Region", "province_state": "Province_State", "lat": "Lat", "lon": "Long_"}
LEGACY_COLUMNS = {"country_region": "Country/Region", "province_state": "Province/State"}
COUNT_COLUMNS = {c: c.capitalize() for c in COUNT_FIELDS}


def read_day_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_id, file_name, content`` of every CSV file under ``folder``; the id is a hash of the file's path."""
    return (spark.read.option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True)
            .text(folder, wholetext=True)
            .select(F.xxhash64("_metadata.file_path").alias("file_id"), F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content")))


def _fields(record: Column) -> Column:
    # Each field is found by the comma before it, so the record gets one in front.
    def unquoted(field: Column) -> Column:
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(field.startswith('"') & field.endswith('"') & (F.length(field) > 1), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1)), unquoted)


def _has(names: dict[str, str]) -> Column:
    return F.forall(F.array(*[F.lit(n) for n in names.values()]), lambda n: F.array_contains("header", n))


def checked_day_files(files: DataFrame) -> DataFrame:
    """``files`` with ``ds``, ``header`` (column names) and ``reason``, which is null for usable files.

    The reason is the first that applies: ``name`` (no real date written
    ``MM-dd-yyyy.csv``), ``empty`` (white space only) or ``columns`` (needed
    ones are absent from the first line).
    """
    text = F.regexp_replace(F.coalesce("content", F.lit("")), "^﻿", "")
    layout = F.when(F.array_contains("header", "Province_State"), _has(CURRENT_COLUMNS)).otherwise(_has(LEGACY_COLUMNS))
    return (files.withColumn("content", text)
            .withColumn("ds", F.when(F.length("file_name") == 14, date_from_file_name("file_name")))
            .withColumn("header", _fields(F.regexp_extract("content", RECORD, 1)))
            .withColumn("reason", F.when(F.col("ds").isNull(), "name").when(trim_unicode("content") == "", "empty")
                        .when(~(layout & _has(COUNT_COLUMNS)), "columns")))


def day_file_records(files: DataFrame) -> DataFrame:
    """``ds, header, fields`` for every data row of the usable files."""
    usable = checked_day_files(files).where("reason is null")
    records = F.regexp_extract_all("content", F.lit(RECORD), F.lit(1))
    return (usable.select("ds", "header", F.posexplode(records).alias("at", "record")).where("at > 0")
            .select("ds", "header", _fields(F.col("record")).alias("fields")))


def present(value: Column) -> Column:
    """The trimmed value; null when it is missing, empty or ``NA``."""
    trimmed = trim_unicode(value)
    return F.when(~trimmed.isin("", "NA"), trimmed)


def day_file_rows(files: DataFrame) -> DataFrame:
    """Data rows of the usable files in the raw shape that ``reports.clean_reports`` reads."""
    def value(name: str) -> Column:
        at = F.array_position("header", F.lit(name)).cast("int")
        return F.when(at > 0, present(F.get("fields", at - 1)))

    current = F.array_contains("header", "Province_State")
    places = [F.when(current, value(name)).otherwise(value(LEGACY_COLUMNS[c]) if c in LEGACY_COLUMNS else F.lit(None)).alias(c)
              for c, name in CURRENT_COLUMNS.items()]
    return day_file_records(files).select(F.col("ds").alias(REPORT_DAY), *places, *[value(n).alias(c) for c, n in COUNT_COLUMNS.items()])
