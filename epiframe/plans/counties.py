"""County series, scraped populations and per-capita rates.

The county series is filtered at the Parquet scan (state, date and county
predicates push down); populations come from HTML pages parsed on the
executors.  The population side is one row per county, and AQE broadcasts it
at run time when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.measures import rate_per_capita
from ..operators.joins import lookup_join, missing_keys
from ..sources.html import CELL as _CELL
from ..sources.html import population_rows, table_cells
from ..sources.tables import read_table
from .rollups import observations, us_place_totals

STATE = "Georgia"
SINCE = "2020-05-01"
UNASSIGNED = "Unknown"


def scope_series(series: DataFrame, state: str = STATE, since: str = SINCE, exclude: str = UNASSIGNED) -> DataFrame:
    """Rows of one state from a day on, without unassigned or unnamed counties."""
    kept = series.where((F.col("state") == state) & (F.col("date") >= F.lit(since).cast("date"))
                        & F.col("county").isNotNull() & (F.col("county") != exclude))
    return kept.select("date", "county", F.col("cases").cast("double").alias("cases"),
                       F.col("deaths").cast("double").alias("deaths"))


def georgia_county_scope(spark: SparkSession, root: str) -> DataFrame:
    """County series rows used by the map: Georgia, from 2020-05-01, assigned counties only."""
    return scope_series(read_table(spark, root, "county_series"))


def population_table(spark: SparkSession, root: str) -> DataFrame:
    """County populations from the state population pages."""
    return population_rows(read_table(spark, root, "population_pages"))


def html_table_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of every HTML table in the pages, with position and header name."""
    return table_cells(read_table(spark, root, "population_pages"))


def state_populations(spark: SparkSession, root: str, state: str) -> DataFrame:
    return population_table(spark, root).where(F.col("state") == state).select("county", "pop")


def rates_of(scope: DataFrame, pops: DataFrame) -> DataFrame:
    """Attach populations by exact county text and compute cases per thousand."""
    joined = lookup_join(scope, pops, "county")
    return joined.select("date", "county", "cases", "deaths", "pop",
                         rate_per_capita("cases", "pop", 1000.0).alias("cases_per_thousand"))


def county_rates(spark: SparkSession, root: str, state: str = STATE) -> DataFrame:
    return rates_of(georgia_county_scope(spark, root), state_populations(spark, root, state))


def county_daily_rates(spark: SparkSession, root: str) -> DataFrame:
    """Scoped county series with populations and cases per thousand people."""
    return county_rates(spark, root)


def missing_populations(spark: SparkSession, root: str) -> DataFrame:
    """Scoped counties without a usable population, whose rates are therefore null."""
    pops = state_populations(spark, root, STATE).where(F.col("pop").isNotNull())
    return missing_keys(georgia_county_scope(spark, root), pops, "county")


def county_series_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """County-days reported more than once, and how far the repeats disagree."""
    series = read_table(spark, root, "county_series")
    return (series.groupBy("state", "county", "date")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("cases").alias("min_cases"), F.max("cases").alias("max_cases"),
                 (F.count_distinct(F.struct("fips", "cases", "deaths")) == 1).alias("identical"))
            .where(F.col("rows") >= 2))


def state_totals_of(series: DataFrame) -> DataFrame:
    named = F.when(F.col("county").isNotNull() & (F.col("county") != UNASSIGNED), F.col("county"))
    return series.groupBy("state", "date").agg(
        F.sum("cases").alias("cases"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("deaths"),
        F.count_distinct(named).alias("counties"))


def state_totals_from_counties(spark: SparkSession, root: str) -> DataFrame:
    """One row per state and day from the county series, a second source of state totals."""
    return state_totals_of(read_table(spark, root, "county_series"))


def county_day_series(series: DataFrame) -> DataFrame:
    """One row per state, county and date.

    Repeated reports of a county-day collapse to the largest count: exact
    repeats are equal, and of two differing cumulative counts the larger is
    the more complete report.  The partial aggregate runs map-side, so a
    state holding a large share of the rows still shuffles one row per
    county-day and map task.
    """
    return series.groupBy("state", "county", "date").agg(F.max("cases").alias("cases"), F.max("deaths").alias("deaths"))


def county_daily_new_cases(spark: SparkSession, root: str) -> DataFrame:
    """New cases and deaths per county and day from the cumulative county series.

    Each county (state and county name, since names repeat across states) is
    ordered by date, so rows that arrived out of order are placed by their
    date.  A day's new count is its total minus the previous reported day's;
    the first day keeps its total and dips stay negative.  The window holds
    one county's days only.
    """
    daily = county_day_series(read_table(spark, root, "county_series"))
    w = Window.partitionBy("state", "county").orderBy("date")
    first = F.row_number().over(w) == 1

    def new(c: str):
        return F.when(first, F.col(c)).otherwise(F.col(c) - F.lag(c).over(w))

    return daily.select("state", "county", "date", "cases", new("cases").alias("new_cases"),
                        "deaths", new("deaths").alias("new_deaths"))


def state_first_crossings_from_counties(spark: SparkSession, root: str, threshold: float = 100.0) -> DataFrame:
    """First day each state's county series summed to at least 100 cases, and that day's total.

    Built on the one-row-per-county-day series, so a repeated county report
    does not bring a state's crossing forward; compare with the report-side
    ``state_first_crossings``.
    """
    daily = county_day_series(read_table(spark, root, "county_series"))
    totals = daily.groupBy("state", "date").agg(F.sum("cases").alias("cases"))
    return (totals.where(F.col("cases") >= threshold).groupBy("state")
            .agg(F.min("date").alias("first_date"), F.min_by("cases", "date").alias("cases")))


def state_daily_rates(spark: SparkSession, root: str) -> DataFrame:
    """Cases per thousand for every state and day, populations summed from the county pages."""
    pops = (population_table(spark, root).groupBy("state").agg(F.sum("pop").alias("pop"))
            .where(F.col("pop").isNotNull()))
    totals = state_totals_of(read_table(spark, root, "county_series"))
    joined = totals.join(pops, "state", "inner")
    return joined.select("state", "date", "cases", "pop", rate_per_capita("cases", "pop", 1000.0).alias("cases_per_thousand"))


def source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """United States state totals from the daily reports against those from the county series.

    Report rows without a province are dropped after the join (a null state
    never matches there).  Filtering them before the rollup would let Catalyst
    push the test through the cleaning projections and inline the province
    rules, each carrying the country rules, into a per-row scan filter.
    """
    report = (us_place_totals(observations(spark, root))
              .select(F.col("province").alias("state"), "ds", F.col("confirmed").alias("report_confirmed")))
    county = (state_totals_of(read_table(spark, root, "county_series"))
              .select("state", F.col("date").alias("ds"), F.col("cases").cast("double").alias("county_cases")))
    both = report.join(county, ["state", "ds"], "full_outer")
    unnamed_report = F.col("state").isNull() & F.col("report_confirmed").isNotNull()
    diff = F.col("report_confirmed") - F.col("county_cases")
    return both.where(~unnamed_report).select(
        "state", "ds", "report_confirmed", "county_cases", diff.alias("diff"),
        F.try_divide(diff, F.when(F.col("county_cases") != 0, F.col("county_cases"))).alias("rel_diff"))


def top_county_rates(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten scoped counties with the highest cases per thousand on the latest day."""
    rates = county_rates(spark, root)
    latest = rates.select(F.max("date")).scalar()
    day = rates.where((F.col("date") == latest) & F.col("cases_per_thousand").isNotNull())
    return (day.orderBy(F.desc("cases_per_thousand"), F.asc_nulls_last("county"), F.desc("cases"))
            .limit(n).select("date", "county", "cases", "pop", "cases_per_thousand"))


def approx_rate_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of county cases per thousand for each day (legend breaks)."""
    rates = county_rates(spark, root).where(F.col("cases_per_thousand").isNotNull())
    q = F.percentile_approx("cases_per_thousand", [0.1, 0.5, 0.9], accuracy)
    out = rates.groupBy("date").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("date", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def _cell_text_sql(cell: str) -> str:
    from ..functions.text import TRIM_PATTERN
    from ..sources.html import CELL_INNER, ENTITIES
    text = f"regexp_replace(regexp_extract({cell}, '{CELL_INNER}', 1), '<[^>]*>', '', 'g')"
    for entity, char in ENTITIES:
        text = f"replace({text}, '{entity}', '{char.replace(chr(39), chr(39) * 2)}')"
    return f"regexp_replace({text}, '{TRIM_PATTERN}', '', 'g')"


def _tables_sql() -> str:
    from ..sources.html import CELL, HIDDEN, ROW, TABLE
    first = f"regexp_extract_all(rows[1], '{CELL}', 0)"
    return f"""
visible AS (SELECT page_id, url, regexp_replace(html, '{HIDDEN}', '', 'g') AS h FROM population_pages),
tables AS (
  SELECT page_id, url, unnest(t) AS table_html, generate_subscripts(t, 1) - 1 AS table_index
  FROM (SELECT page_id, url, regexp_extract_all(h, '{TABLE}', 1) AS t FROM visible)
),
table_rows AS (
  SELECT page_id, url, table_index, regexp_extract_all(table_html, '{ROW}', 1) AS rows FROM tables
),
headed AS (
  SELECT *, list_transform({first}, lambda c: {_cell_text_sql('c')}) AS first_texts,
         CASE WHEN len({first}) > 0
                   AND list_bool_and(list_transform({first}, lambda c: lower(regexp_extract(c, '(?is)^<(t[dh])', 1)) = 'th'))
              THEN list_transform({first}, lambda c: {_cell_text_sql('c')}) END AS headers
  FROM table_rows
),
row_cells AS (
  SELECT page_id, url, table_index, headers, first_texts, unnest(rows) AS row_html, generate_subscripts(rows, 1) - 1 AS row_index
  FROM headed
)"""


HTML_TABLE_CELLS_SQL = "WITH " + _tables_sql().strip() + f""",
cells AS (
  SELECT page_id, table_index, row_index, headers, unnest(c) AS cell, generate_subscripts(c, 1) - 1 AS col_index
  FROM (SELECT *, regexp_extract_all(row_html, '{_CELL}', 0) AS c FROM row_cells)
)
SELECT page_id, CAST(table_index AS INTEGER) AS table_index, CAST(row_index AS INTEGER) AS row_index,
       CAST(col_index AS INTEGER) AS col_index,
       lower(regexp_extract(cell, '(?is)^<(t[dh])', 1)) = 'th' AS is_header,
       headers[col_index + 1] AS header, {_cell_text_sql('cell')} AS text
FROM cells"""

_NUMBER_SQL = "CASE WHEN regexp_matches(regexp_replace(@v, '{trim}', '', 'g'), '{dec}') THEN TRY_CAST(regexp_replace(@v, '{trim}', '', 'g') AS DOUBLE) END"


def _population_sql() -> str:
    from ..functions.text import DECIMAL_PATTERN, TRIM_PATTERN
    from ..sources.html import CELL
    num = _NUMBER_SQL.format(trim=TRIM_PATTERN, dec=DECIMAL_PATTERN).replace("@v", "replace(texts[list_position(header, 'Population')], ',', '')")
    county = f"regexp_replace(replace(texts[list_position(header, 'County')], 'County', ''), '{TRIM_PATTERN}', '', 'g')"
    return "WITH " + _tables_sql().strip() + f""",
pop_table AS (
  SELECT page_id, min(table_index) AS table_index FROM headed
  WHERE list_contains(headers, 'Rank') AND list_contains(headers, 'County') AND list_contains(headers, 'Population')
  GROUP BY page_id
),
body AS (
  SELECT r.page_id, r.url, r.first_texts AS header,
         list_transform(regexp_extract_all(r.row_html, '{CELL}', 0), lambda c: {_cell_text_sql('c')}) AS texts
  FROM row_cells r JOIN pop_table p ON r.page_id = p.page_id AND r.table_index = p.table_index
  WHERE r.row_index >= 1
),
population AS (
  SELECT page_id,
         CASE WHEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/([^/?#]+)', 1) <> ''
              THEN list_aggregate(list_transform(string_split(replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/([^/?#]+)', 1), '-', ' '), ' '),
                                                 lambda w: upper(w[1]) || lower(w[2:])), 'string_agg', ' ') END AS state,
         {county} AS county, {num} AS pop
  FROM body
  WHERE texts[1] IS NULL OR NOT contains(texts[1], 'Census Bur')
)"""


POPULATION_TABLE_SQL = _population_sql() + "\nSELECT page_id, state, county, pop FROM population"

_SCOPE = """
scope AS (
  SELECT date, county, CAST(cases AS DOUBLE) AS cases, CAST(deaths AS DOUBLE) AS deaths FROM county_series
  WHERE state = 'Georgia' AND date >= DATE '2020-05-01' AND county IS NOT NULL AND county <> 'Unknown'
),
rates AS (
  SELECT s.date, s.county, s.cases, s.deaths, p.pop,
         CASE WHEN p.pop <> 0 THEN 1000 * s.cases / p.pop END AS cases_per_thousand
  FROM scope s LEFT JOIN (SELECT county, pop FROM population WHERE state = 'Georgia') p ON s.county = p.county
),
state_totals AS (
  SELECT state, date, SUM(cases) AS cases, COALESCE(SUM(deaths), 0) AS deaths,
         COUNT(DISTINCT CASE WHEN county <> 'Unknown' THEN county END) AS counties
  FROM county_series GROUP BY state, date
)"""


def with_rates(body: str) -> str:
    return _population_sql() + "," + _SCOPE + "\n" + body


GEORGIA_COUNTY_SCOPE_SQL = with_rates("SELECT * FROM scope")
COUNTY_DAILY_RATES_SQL = with_rates("SELECT * FROM rates")
MISSING_POPULATIONS_SQL = with_rates("""
SELECT DISTINCT county FROM scope
WHERE county NOT IN (SELECT county FROM population WHERE state = 'Georgia' AND pop IS NOT NULL AND county IS NOT NULL)""")
STATE_TOTALS_FROM_COUNTIES_SQL = with_rates("SELECT state, date, CAST(cases AS BIGINT) AS cases, CAST(deaths AS BIGINT) AS deaths, counties FROM state_totals")
STATE_DAILY_RATES_SQL = with_rates("""
SELECT t.state, t.date, CAST(t.cases AS BIGINT) AS cases, p.pop, CASE WHEN p.pop <> 0 THEN 1000 * t.cases / p.pop END AS cases_per_thousand
FROM state_totals t JOIN (SELECT state, SUM(pop) AS pop FROM population GROUP BY state HAVING SUM(pop) IS NOT NULL) p
  ON t.state = p.state""")
COUNTY_SERIES_DUPLICATES_SQL = """
SELECT state, county, date, COUNT(*) AS rows, min(cases) AS min_cases, max(cases) AS max_cases,
       COUNT(DISTINCT (fips, cases, deaths)) = 1 AS identical
FROM county_series GROUP BY state, county, date HAVING COUNT(*) >= 2"""
TOP_COUNTY_RATES_SQL = with_rates("""
SELECT date, county, cases, pop, cases_per_thousand FROM rates
WHERE date = (SELECT max(date) FROM rates) AND cases_per_thousand IS NOT NULL
ORDER BY cases_per_thousand DESC, county ASC NULLS LAST, cases DESC LIMIT 10""")


def _source_reconciliation_sql() -> str:
    from .sql_common import TOTALS_CTE
    return "WITH " + TOTALS_CTE + """,
state_totals AS (SELECT state, date, SUM(cases) AS cases FROM county_series GROUP BY state, date),
report AS (SELECT province AS state, ds, confirmed AS report_confirmed FROM us_totals WHERE province IS NOT NULL),
county AS (SELECT state, date AS ds, CAST(cases AS DOUBLE) AS county_cases FROM state_totals)
SELECT COALESCE(r.state, c.state) AS state, COALESCE(r.ds, c.ds) AS ds, r.report_confirmed, c.county_cases,
       r.report_confirmed - c.county_cases AS diff,
       CASE WHEN c.county_cases <> 0 THEN (r.report_confirmed - c.county_cases) / c.county_cases END AS rel_diff
FROM report r FULL OUTER JOIN county c ON r.state = c.state AND r.ds = c.ds"""


SOURCE_RECONCILIATION_SQL = _source_reconciliation_sql()

COUNTY_DAY_SERIES_CTE = """
county_days AS (
  SELECT state, county, date, max(cases) AS cases, max(deaths) AS deaths FROM county_series GROUP BY state, county, date
)"""
COUNTY_DAILY_NEW_CASES_SQL = "WITH " + COUNTY_DAY_SERIES_CTE + """
SELECT state, county, date, cases,
       CASE WHEN row_number() OVER w = 1 THEN cases ELSE cases - lag(cases) OVER w END AS new_cases,
       deaths,
       CASE WHEN row_number() OVER w = 1 THEN deaths ELSE deaths - lag(deaths) OVER w END AS new_deaths
FROM county_days
WINDOW w AS (PARTITION BY state, county ORDER BY date)"""
STATE_FIRST_CROSSINGS_FROM_COUNTIES_SQL = "WITH " + COUNTY_DAY_SERIES_CTE + """,
state_days AS (SELECT state, date, CAST(SUM(cases) AS BIGINT) AS cases FROM county_days GROUP BY state, date)
SELECT state, min(date) AS first_date, arg_min(cases, date) AS cases FROM state_days WHERE cases >= 100 GROUP BY state"""
