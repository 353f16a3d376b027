"""Alerts on places whose cumulative count falls or that stop reporting, kept current while reports stream in.

Alerts are derived from the place totals of each batch and released together
with them (see ``totals``), so rows that arrive later withdraw alerts as well as
raise them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.series import dips
from ..plans.sql_common import with_totals
from ..releases import Releases
from ..session import checkpoint_root, run_token
from ..sources.reports import rules_for
from .reports import raw_report_stream
from .totals import start_totals

PLACE = ["country", "province"]
ALERTS = "alerts"


def place_alerts(totals: DataFrame, silent_days: int = 7) -> DataFrame:
    """``country, province, alert, ds, last_ds, drop`` from place totals.

    ``fall``: the count of ``ds`` is below that of ``last_ds``, the row before.
    ``silent``: nothing came in the ``silent_days`` after ``last_ds``, though
    other places reported at their end or later.
    """
    days = totals.where("ds is not null").select(*PLACE, "ds", "confirmed")
    falls = dips(days, PLACE).select(*PLACE, F.lit("fall").alias("alert"), "ds", F.col("prev_ds").alias("last_ds"), "drop")
    following = F.lead("ds").over(Window.partitionBy(*PLACE).orderBy("ds"))
    due = F.date_add("ds", silent_days)
    silent = (days.withColumn("following", following).where(F.col("following").isNull() | (F.col("following") > due))
              .where(due <= days.agg(F.max("ds")).scalar())
              .select(*PLACE, F.lit("silent").alias("alert"), due.alias("ds"), F.col("ds").alias("last_ds"), F.lit(None).cast("double").alias("drop")))
    return falls.unionByName(silent)


def streaming_place_alerts(spark: SparkSession, root: str, name: str | None = None, max_files: int | None = None) -> DataFrame:
    """Current alerts on falling counts and silent places, maintained from streamed report rows.

    Runs that give the same ``name`` continue one stream: its releases and its
    progress lie in folders of that name.
    """
    name = f"place_alerts/{name or run_token()}"
    releases = Releases(spark, name)
    start_totals(raw_report_stream(spark, root, root, max_files), rules_for(spark, root), PLACE, releases,
                 f"{checkpoint_root(spark)}/epiframe-streams/{name}", {ALERTS: place_alerts})
    return releases.read(ALERTS)


STREAMING_PLACE_ALERTS_SQL = with_totals(""",
rows AS (
  SELECT country, province, ds, confirmed, lag(ds) OVER w AS prev_ds, lag(confirmed) OVER w AS prev, lead(ds) OVER w AS next_ds
  FROM place_totals WINDOW w AS (PARTITION BY country, province ORDER BY ds)
)
SELECT country, province, 'fall' AS alert, ds, prev_ds AS last_ds, prev - confirmed AS drop FROM rows WHERE confirmed < prev
UNION ALL
SELECT country, province, 'silent', ds + 7, ds, NULL FROM rows
WHERE (next_ds IS NULL OR next_ds > ds + 7) AND ds + 7 <= (SELECT max(ds) FROM rows)""")
