"""Daily totals kept current while report rows stream in, with tables derived from them.

The stream itself holds no state, so its memory does not grow with the number of
places and days.  Every batch adds its rows to the totals of the last release,
keeps the newest fetch of each day, and releases totals and derived tables
together.  So readers always find one state of the reports, a revised file
replaces its day, and what late rows disprove is gone.  A release also lists the
files of rows that it contains.  A batch that is repeated after a failure has
only files that are listed already, and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import active_cases
from ..functions.rules import NameRule
from ..operators.aggregate import MEASURES
from ..releases import Releases
from ..session import staged
from ..sources.fetch_table import stamped_rows

TOTALS = "totals"
FILES = "files"


def run_stream(writer, available_now: bool):
    """Start a stream: either process all that is there and stop, or look for new rows every minute."""
    q = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        q.awaitTermination()
    return q


def newest_sums(rows: DataFrame, newest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sums per key, day and fetch of ``rows``, which may be sums themselves, if the fetch is the ``newest`` of its day."""
    holds = rows["ds"].eqNullSafe(newest["ds"]) & (rows["fetch_id"] == newest["fetch_id"])
    return rows.join(newest, holds, "left_semi").groupBy(*keys, "ds", "fetch_id").agg(*[F.sum(m).alias(m) for m in MEASURES])


def current_totals(released: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Released sums as case totals: ``keys, ds, confirmed, deaths, recovered, active``."""
    c, d, r = (F.coalesce(F.col(m), F.lit(0.0)) for m in MEASURES)
    return released.select(*keys, "ds", c.alias("confirmed"), d.alias("deaths"), r.alias("recovered"), active_cases(c, d, r).alias("active"))


def start_totals(raw: DataFrame, rules: tuple[NameRule, ...], keys: Sequence[str], releases: Releases, checkpoint: str,
                 derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None, available_now: bool = True):
    """Keep the table ``totals`` of ``releases`` current, and each ``derived`` table, which is computed from the case totals."""
    spark = raw.sparkSession
    columns = [*keys, "ds", "fetch_id", *MEASURES]
    cleaned = stamped_rows(raw, rules).select(*columns, F.input_file_name().alias("file"))

    def apply_batch(batch: DataFrame, _: int) -> None:
        before = releases.current()
        with releases.new() as folder, staged(batch, "streamed_rows", spark) as rows:
            files = rows.select("file").distinct()
            if before:
                listed = spark.read.parquet(f"{before}/{FILES}")
                rows, files = rows.join(listed, "file", "left_anti"), files.union(listed).distinct()
            files.coalesce(1).write.parquet(f"{folder}/{FILES}")
            rows = rows.select(*columns)
            if before:
                rows = rows.union(spark.read.parquet(f"{before}/{TOTALS}").select(*columns))
            # Written first, so that Spark knows how few they are and drops older fetches where they lie.
            with staged(rows.groupBy("ds").agg(F.max("fetch_id").alias("fetch_id")), "newest_fetches", spark) as newest:
                newest_sums(rows, newest, keys).write.parquet(f"{folder}/{TOTALS}")
            totals = current_totals(spark.read.parquet(f"{folder}/{TOTALS}"), keys)
            for name, build in (derived or {}).items():
                build(totals).write.parquet(f"{folder}/{name}")

    return run_stream(cleaned.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint), available_now)
