"""Report rows as streams: incremental ingest, live country totals and crossings.

Both report tables are read with the file stream source, so new files of
rows (a new fetch, or more rows of one) are picked up as they land.  Progress
lives in a checkpoint folder; after a stop, a restart with the same
checkpoint continues where it left off.

* The canonical sink is a file sink whose rows carry report day and fetch (see
  ``sources.fetch_table``).  The file sink commits each batch exactly once,
  and reading keeps only the newest fetch of each day, so a revised file
  replaces its day and a late older fetch changes nothing.
* Country totals are released with every batch (see ``totals``), and crossings
  are read from them.
* Quarantined fields are a stateless filter into an append-only file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import NameRule
from ..plans.reports import rejected_fields
from ..releases import Releases
from ..session import checkpoint_root, new_table_path, run_token
from ..sources import fetch_table
from ..sources.reports import current_rows, legacy_rows, rules_for
from ..sources.tables import table_path
from .totals import TOTALS, current_totals, run_stream, start_totals


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream table ``name`` from ``folder``: files ``<name>*.parquet``, or the part files of folders so named."""
    schema = spark.read.parquet(table_path(folder, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def raw_report_stream(spark: SparkSession, legacy_folder: str, current_folder: str,
                      max_files: int | None = None) -> DataFrame:
    """Both report layouts as one stream of raw rows."""
    legacy = table_stream(spark, legacy_folder, "legacy_reports", max_files)
    current = table_stream(spark, current_folder, "current_reports", max_files)
    return legacy_rows(legacy).unionByName(current_rows(current))


def stream_location(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh sink folder and checkpoint folder for one run of stream ``name``."""
    token = run_token()
    return new_table_path(spark, name), f"{checkpoint_root(spark)}/epiframe-streams/{name}/{token}"


def start_canonical_ingest(spark: SparkSession, raw: DataFrame, rules: tuple[NameRule, ...], sink_root: str,
                           checkpoint: str, available_now: bool = True):
    """Clean streamed report rows into the canonical sink."""
    stamped = fetch_table.stamped_rows(raw, rules)
    writer = (stamped.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .option("path", fetch_table.data_path(sink_root)))
    return run_stream(writer, available_now)


def incremental_report_ingest(spark: SparkSession, root: str, sink_root: str | None = None,
                              checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the canonical table current from streamed report rows; returns the current table."""
    default_sink, default_cp = stream_location(spark, "canonical_stream")
    sink_root, checkpoint = sink_root or default_sink, checkpoint or default_cp
    raw = raw_report_stream(spark, root, root, max_files)
    start_canonical_ingest(spark, raw, rules_for(spark, root), sink_root, checkpoint)
    return fetch_table.read_streamed(spark, sink_root)


def read_totals(releases: Releases) -> DataFrame:
    """Country daily totals of the newest release."""
    return current_totals(releases.read(TOTALS), ["country"])


def read_crossings(releases: Releases, threshold: float = 100.0) -> DataFrame:
    """First day of each country at or above ``threshold``, from the current totals.

    Nothing about crossings is stored, so a revision that withdraws one cannot
    leave a stale row behind.
    """
    return (read_totals(releases).where(F.col("confirmed") >= threshold).groupBy("country")
            .agg(F.min("ds").alias("first_ds")))


def _country_stream(spark: SparkSession, root: str, sink_root: str | None, checkpoint: str | None,
                    max_files: int | None) -> Releases:
    default_sink, default_cp = stream_location(spark, "country_totals_stream")
    releases = Releases(spark, "country_totals_stream", sink_root or default_sink)
    start_totals(raw_report_stream(spark, root, root, max_files), rules_for(spark, root), ["country"], releases, checkpoint or default_cp)
    return releases


def streaming_country_totals(spark: SparkSession, root: str, sink_root: str | None = None,
                             checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Country daily totals maintained from streamed report rows; revised files replace their day."""
    return read_totals(_country_stream(spark, root, sink_root, checkpoint, max_files))


def streaming_first_crossings(spark: SparkSession, root: str, sink_root: str | None = None,
                              checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Each country's first day at or above 100 confirmed, kept current as rows stream in."""
    return read_crossings(_country_stream(spark, root, sink_root, checkpoint, max_files))


def start_validation(raw: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append quarantined count fields of streamed rows to a file sink, exactly once."""
    rows = raw.select("source_file", "fetched_at", "country_region", "province_state",
                      "confirmed", "deaths", "recovered")
    writer = (rejected_fields(rows).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return run_stream(writer, available_now)


QUARANTINE_SCHEMA = ("source_file string, fetched_at timestamp, country_region string, province_state string, "
                     "field string, raw_value string, reason string")


def streaming_report_validation(spark: SparkSession, root: str, sink: str | None = None,
                                checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Quarantine unusable count fields continuously as report rows stream in."""
    default_sink, default_cp = stream_location(spark, "quarantine_stream")
    sink, checkpoint = sink or default_sink, checkpoint or default_cp
    start_validation(raw_report_stream(spark, root, root, max_files), sink, checkpoint)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(sink)
