"""Jobs over raw day files: ingest them, list those to fetch again, and profile their columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import DECIMAL_PATTERN
from ..session import new_table_path
from ..sources.day_files import checked_day_files, day_file_records, day_file_rows, present, read_day_files
from ..sources.reports import clean_reports, rules_for
from ..sources.tables import read_table
from .rollups import publish_canonical


def unreadable_files(files: DataFrame) -> DataFrame:
    """Files that cannot be ingested, why, and whether no other file holds their day."""
    checked = checked_day_files(files).select("file_id", "file_name", "ds", "reason")
    read = checked.where("reason is null").select("ds", F.lit(False).alias("lost")).distinct()
    return (checked.where("reason is not null").join(read, "ds", "left")
            .select("file_id", "file_name", "ds", "reason",
                    F.when(F.col("ds").isNotNull(), F.coalesce("lost", F.lit(True))).alias("day_lost")))


def unreadable_day_files(spark: SparkSession, root: str) -> DataFrame:
    """Day files to fetch again, with the reason and whether their day is lost."""
    return unreadable_files(read_table(spark, root, "day_files"))


def csv_day_file_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Publish the canonical observations of all usable day files, and a quarantine table of the others.

    The files are those under ``folder``, or else the rows of the table
    ``day_files``.
    """
    files = read_day_files(spark, folder) if folder else read_table(spark, root, "day_files")
    unreadable_files(files).write.parquet(new_table_path(spark, "day_file_quarantine"))
    return publish_canonical(clean_reports(day_file_rows(files), rules_for(spark, root)),
                             new_table_path(spark, "day_file_observations"))


def column_types(files: DataFrame) -> DataFrame:
    """For each column name of the usable files: where it occurs, how full it is and which type its values allow."""
    seen = (checked_day_files(files).where("reason is null")
            .select("ds", F.explode(F.array_distinct("header")).alias("column"))
            .groupBy("column").agg(F.count("*").alias("files"), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")))
    cell = F.explode(F.arrays_zip(F.col("header").alias("column"), F.col("fields").alias("value")))
    values = (day_file_records(files).select(cell.alias("cell"))
              .select("cell.column", present(F.col("cell.value")).alias("value")).where("column is not null and value is not null"))

    def written_as(pattern: str, kind: str) -> Column:
        return F.count_if(F.col("value").rlike(pattern) & F.col("value").try_cast(kind).isNotNull())

    day = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    counts = values.groupBy("column").agg(
        F.count("*").alias("filled"), written_as(DECIMAL_PATTERN, "double").alias("numbers"),
        written_as(day + "$", "date").alias("dates"),
        written_as(day + " [0-9]{2}:[0-9]{2}:[0-9]{2}$", "timestamp_ntz").alias("timestamps"))
    kind = (F.when(F.col("filled") == F.col("numbers"), "number").when(F.col("filled") == F.col("dates"), "date")
            .when(F.col("filled") == F.col("timestamps"), "timestamp").when(F.col("filled") > 0, "text"))
    return seen.join(counts, "column", "left").select(
        "column", "files", "first_ds", "last_ds", F.coalesce("filled", F.lit(0)).cast("long").alias("filled"),
        F.coalesce("numbers", F.lit(0)).cast("long").alias("numbers"), kind.alias("value_type"))


def day_file_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the raw day files over time, to notice layout changes and polluted columns."""
    return column_types(read_table(spark, root, "day_files"))
