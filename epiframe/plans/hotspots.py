"""Where new cases cluster: the group of neighbouring counties that stands out most on each day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import lookup_table
from ..sources.tables import read_table
from .boundaries import county_centroids
from .counties import STATE, county_day_series, georgia_county_scope, state_populations

EARTH_KM = 6371.0088
FOUND = ["date", "size", "members", "cases", "expected", "score"]
#: Scores that differ by less than this share are equal.
TIE = 1e-9
#: Pairs of a centre and a place that are held in memory at once.
CELLS = 1 << 20


def recent_cases(series: DataFrame, dates: DataFrame, counties: DataFrame, days: int = 7) -> DataFrame:
    """``date, county, new_cases``: how much each county's count rose in the ``days`` before each of ``dates``.

    A county's count on a day is its latest one up to that day, and 0 before its
    first.  Counts are spread over the days until the next one, so that each
    date finds its count by an ordinary join.
    """
    by_date = Window.partitionBy("county").orderBy("date")
    known = series.select("county", "date", F.col("cases").cast("double").alias("cases"))
    last = dates.agg(F.max("date")).scalar()
    filled = (known.withColumn("until", F.coalesce(F.date_sub(F.lead("date").over(by_date), 1), F.greatest(last, F.col("date"))))
              .select("county", "cases", F.explode(F.sequence("date", "until")).alias("date")))
    first = dates.agg(F.min("date")).scalar()
    wanted = (counties.select("county", F.explode(F.sequence(first, last)).alias("date"))
              .join(dates.select("date").distinct(), "date", "left_semi"))
    now = wanted.join(filled, ["county", "date"], "left").withColumnRenamed("cases", "now")
    before = filled.select("county", F.date_add("date", days).alias("date"), F.col("cases").alias("before"))
    rise = F.coalesce("now", F.lit(0.0)) - F.coalesce("before", F.lit(0.0))
    return now.join(before, ["county", "date"], "left").select("date", "county", F.greatest(rise, F.lit(0.0)).alias("new_cases"))


def zones(lon: np.ndarray, lat: np.ndarray, pop: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each centre the places by distance from it; where in these lists a zone may end, and its share of all people.

    Places at the same distance join a zone together, and a zone has at most
    half of all people.
    """
    x, y = np.radians(lon), np.radians(lat)
    half = np.sin((y[centres, None] - y) / 2) ** 2 + np.cos(y[centres, None]) * np.cos(y) * np.sin((x[centres, None] - x) / 2) ** 2
    distance = 2 * EARTH_KM * np.arcsin(np.sqrt(np.clip(half, 0, 1)))
    order = np.argsort(distance, axis=1, kind="stable")
    steps = np.diff(np.take_along_axis(distance, order, axis=1), axis=1)
    people = pop[order].cumsum(axis=1)
    allowed = np.hstack([steps > 1e-9, np.ones((len(centres), 1), dtype=bool)]) & (people <= pop.sum() / 2)
    width = int(allowed.any(axis=0).nonzero()[0].max(initial=-1)) + 1
    ends = np.flatnonzero(allowed[:, :width])
    return order[:, :width].copy(), ends, people[:, :width].ravel()[ends] / pop.sum()


def strongest(days: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
    """The best zone around any centre of one block for each of ``days``, or no row if none has more cases than expected.

    ``places`` has one row with the whole map, and ``days`` lists the places with
    new cases by their number in it.  Centres are taken a few at a time, so that
    memory grows with the places and not with their pairs.
    """
    if days.empty:
        return pd.DataFrame(columns=FOUND)
    lon, lat, pop = (np.asarray(places[c].iloc[0], dtype=float) for c in ("lon", "lat", "pop"))
    new = np.zeros((len(days), len(pop)))
    for row, (nth, cases) in enumerate(zip(days["nth"], days["new_cases"], strict=True)):
        new[row, np.asarray(nth, dtype=int)] = cases
    first, last, few = places["first"].iloc[0], min(places["last"].iloc[0], len(pop)), max(1, CELLS // len(pop))
    best: dict[int, tuple] = {}
    for at in range(first, last, few):
        order, ends, share = zones(lon, lat, pop, np.arange(at, min(at + few, last)))
        for row, cases in enumerate(new):
            total = cases.sum()
            inside, expected = cases[order].cumsum(axis=1).ravel()[ends], total * share
            more = np.flatnonzero(inside > expected * (1 + 1e-12))
            if not len(more):
                continue
            inside, expected = inside[more], expected[more]
            outside = np.maximum(total - inside, 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                score = inside * np.log(inside / expected) + np.where(outside > 0, outside * np.log(outside / (total - expected)), 0)
            top = max(score.max(), best[row][0] if row in best else 0)
            tied = np.flatnonzero(score >= top - TIE * max(top, 1))
            centre, end = np.divmod(ends[more[tied]], order.shape[1])
            ways = [(int(e) + 1, np.sort(order[c, :e + 1]).tolist(), inside[k], expected[k], score[k])
                    for c, e, k in zip(centre, end, tied, strict=True) if e == end.min()]
            if row in best and best[row][1][4] >= top - TIE * max(top, 1):
                ways.append(best[row][1])
            best[row] = (top, min(ways))
    return pd.DataFrame([(days["date"].iloc[row], *way) for row, (_, way) in best.items()], columns=FOUND)


def hotspots(new_cases: DataFrame, places: DataFrame, centres: int = 2048, parts: int = 8) -> DataFrame:
    """The zone of ``places`` whose new cases exceed its share of the population most, for each date.

    A zone is a place with all others up to some distance, and at most half of
    all people.  The score is the log-likelihood ratio of a higher rate inside
    the zone against one rate everywhere.  Places without a row in ``new_cases``
    have none.  A group holds one state's map and tries ``centres`` of its places
    on one in ``parts`` of the days.
    """
    row = F.array_sort(F.collect_list(F.struct("county", "pop", "lon", "lat")))
    whole = lookup_table(places.agg(row.alias("p")).select(*[F.col(f"p.{c}").alias(c) for c in ("county", "pop", "lon", "lat")]), "hotspot_map")
    numbered = whole.select(F.posexplode("county").alias("nth", "county"))
    blocks = whole.where(F.size("county") > 0).withColumn("first", F.explode(F.sequence(F.lit(0), F.size("county") - 1, F.lit(centres))))
    daily = (new_cases.join(numbered, "county").groupBy("date").agg(F.collect_list(F.struct("nth", "new_cases")).alias("n"))
             .select("date", F.pmod(F.unix_date("date"), F.lit(parts)).alias("part"), F.col("n.nth").alias("nth"), F.col("n.new_cases").alias("new_cases")))
    maps = (blocks.select("first", (F.col("first") + centres).alias("last"), "pop", "lon", "lat")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    tries = daily.join(blocks.select(F.col("first").alias("block")), how="cross").withColumnRenamed("part", "day_part")
    found = (tries.groupBy("block", "day_part").cogroup(maps.groupBy("first", "part"))
             .applyInPandas(strongest, "date date, size int, members array<int>, cases double, expected double, score double"))
    top = F.max("score").over(Window.partitionBy("date"))
    best = (found.withColumn("top", top).where(F.col("score") >= F.col("top") - TIE * F.greatest("top", F.lit(1.0)))
            .groupBy("date").agg(F.min_by(F.struct("members", "cases", "expected", "score"), F.struct("size", "members")).alias("z")))
    return (best.join(whole.select(F.col("county").alias("names")), how="cross")
            .select("date", F.transform("z.members", lambda i: F.get("names", i)).alias("counties"), "z.cases", "z.expected", "z.score"))


def county_hotspots(spark: SparkSession, root: str, state: str = STATE) -> DataFrame:
    """For every map day, the neighbouring counties where new cases cluster most strongly for their populations."""
    scope = georgia_county_scope(spark, root)
    pops = state_populations(spark, root, state).where("pop > 0").groupBy("county").agg(F.max("pop").alias("pop"))
    centres = (county_centroids(spark, root).where((F.col("state") == state) & F.col("cen_lon").isNotNull() & F.col("cen_lat").isNotNull())
               .groupBy("county").agg(F.min_by(F.struct("cen_lon", "cen_lat"), "doc_id").alias("c")))
    places = lookup_table(scope.select("county").distinct().join(pops, "county").join(centres, "county")
                          .select("county", "pop", F.col("c.cen_lon").alias("lon"), F.col("c.cen_lat").alias("lat")), "hotspot_places")
    series = county_day_series(read_table(spark, root, "county_series").where(F.col("state") == state))
    return hotspots(recent_cases(series, scope, places), places)
