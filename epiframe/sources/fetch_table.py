"""A canonical table that keeps every applied fetch and reads as the newest.

Rows carry their report day ``ds`` and their fetch, ``fetch_id`` (microseconds
of ``fetched_at``), and are never rewritten.  Readers keep, for each report day,
only the rows of its newest fetch.  A late or revised file therefore replaces
its whole day, and an older fetch arriving late changes nothing.

Merges commit through a log.  Layout under the table root::

    <root>/runs/run_id=<run>   rows that one merge applied
    <root>/applied             one row per applied fetch: source_file, ds, fetched_at, fetch_id, applied_at, run_id

A merge writes its rows first and then adds its fetches to the log, in one
file.  Only fetches in the log are read, so a merge that dies leaves the table
as it was, and the next one applies its fetches again.

The streaming ingest appends to ``<root>/data`` instead, where Spark's file sink
keeps the log.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import NameRule
from ..functions.text import date_from_file_name
from ..session import lookup_table, run_token, staged
from .reports import CANONICAL_COLUMNS, clean_reports, latest_fetches

DATA_SCHEMA = ("country string, province string, confirmed double, deaths double, recovered double, "
               "lat double, lon double, ds date, fetch_id bigint")
APPLIED_SCHEMA = ("source_file string, ds date, fetched_at timestamp, fetch_id bigint, applied_at timestamp, "
                  "run_id string")


def data_path(root: str) -> str:
    return f"{root.rstrip('/')}/data"


def runs_path(root: str) -> str:
    return f"{root.rstrip('/')}/runs"


def applied_path(root: str) -> str:
    return f"{root.rstrip('/')}/applied"


def fetch_id(ts: str = "fetched_at"):
    return F.unix_micros(F.col(ts))


def stamped_rows(rows: DataFrame, rules: tuple[NameRule, ...]) -> DataFrame:
    """Clean raw report rows and tag them with their fetch."""
    out = clean_reports(rows, rules, keep=(fetch_id().alias("fetch_id"),))
    return out.select("country", "province", "confirmed", "deaths", "recovered", "lat", "lon", "ds", "fetch_id")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_applied(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, applied_path(root), APPLIED_SCHEMA)


def newest_applied(spark: SparkSession, root: str) -> DataFrame:
    """``ds, fetch_id, run_id`` of the fetch that holds for each report day."""
    return (read_applied(spark, root).groupBy("ds").agg(F.max(F.struct("fetch_id", "run_id")).alias("newest"))
            .select("ds", "newest.*"))


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    """The canonical table as merges left it.

    The log has a row per fetched file, so the join prunes runs that were
    superseded altogether and needs no look at the data to find newest fetches.
    """
    rows = _read(spark, runs_path(root), f"{DATA_SCHEMA}, run_id string")
    return rows.join(newest_applied(spark, root), ["ds", "fetch_id", "run_id"], "left_semi").select(*CANONICAL_COLUMNS)


def read_streamed(spark: SparkSession, root: str) -> DataFrame:
    """The canonical table as the streaming ingest keeps it.

    The newest fetches, one row per day, are written first.  Spark then knows
    how few they are and leaves the observations where they lie.
    """
    data = _read(spark, data_path(root), DATA_SCHEMA)
    newest = lookup_table(data.groupBy("ds").agg(F.max("fetch_id").alias("fetch_id")), "newest_streamed")
    return data.join(newest, ["ds", "fetch_id"], "left_semi").select(*CANONICAL_COLUMNS)


def merge_fetches(spark: SparkSession, root: str, rows: DataFrame, rules: tuple[NameRule, ...]) -> DataFrame:
    """Apply raw report rows fetched since the last merge; returns the fetches applied now.

    For every file in ``rows`` whose newest fetch is later than the fetch
    already applied for its day, the rows of that newest fetch are added and
    supersede the day's earlier rows.  Re-running with the same input applies
    nothing.
    """
    run = run_token()
    incoming = (latest_fetches(rows)
                .select("source_file", date_from_file_name("source_file").alias("ds"),
                        F.col("latest_fetched_at").alias("fetched_at"),
                        fetch_id("latest_fetched_at").alias("fetch_id")))
    applied = newest_applied(spark, root).select("ds", F.col("fetch_id").alias("applied_id"))
    todo = (incoming.join(applied, "ds", "left")
            .where(F.col("applied_id").isNull() | (F.col("fetch_id") > F.col("applied_id")))
            .select("source_file", "ds", "fetched_at", "fetch_id"))
    with staged(todo, "fetches_to_apply") as fetches:
        picked = rows.join(fetches.select("source_file", "fetched_at"), ["source_file", "fetched_at"], "left_semi")
        # Rebalanced by day, a day's rows lie in a few well-sized files, and a large day is split.
        stamped_rows(picked, rules).hint("rebalance", "ds").write.parquet(f"{runs_path(root)}/run_id={run}")
        (fetches.withColumn("applied_at", F.current_timestamp()).withColumn("run_id", F.lit(run))
         .coalesce(1).write.mode("append").parquet(applied_path(root)))
    return read_applied(spark, root).where(F.col("run_id") == run).drop("run_id")
