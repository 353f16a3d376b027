"""Reference SQL shared by the report jobs, written for DuckDB.

The statements state what the Spark jobs return, over the same tables
registered as views under their own names; tests compare the two.
"""

from ..functions.text import DECIMAL_PATTERN, TRIM_PATTERN

_TRIM = TRIM_PATTERN.replace("'", "''")
_DEC = DECIMAL_PATTERN.replace("'", "''")


def _num(col: str) -> str:
    t = f"regexp_replace({col}, '{_TRIM}', '', 'g')"
    return f"CASE WHEN regexp_matches({t}, '{_DEC}') THEN TRY_CAST({t} AS DOUBLE) END"


def _clean(col: str) -> str:
    return f"NULLIF(regexp_replace({col}, '{_TRIM}', '', 'g'), '')"


def _match(value: str) -> str:
    return (f"((r.test = 'contains' AND contains({value}, r.pattern)) OR (r.test = 'equals' AND {value} = r.pattern)"
            f" OR (r.test = 'ends_with' AND ends_with({value}, r.pattern))"
            f" OR (r.test = 'starts_with' AND starts_with({value}, r.pattern)))")


# Raw rows of both layouts, every fetch kept.
REPORT_ROWS_CTE = """
report_rows AS (
  SELECT source_file, fetched_at, 'legacy' AS layout, country_region, province_state,
         CAST(NULL AS VARCHAR) AS admin2, confirmed, deaths, recovered,
         CAST(NULL AS VARCHAR) AS lat, CAST(NULL AS VARCHAR) AS lon
  FROM legacy_reports
  UNION ALL
  SELECT source_file, fetched_at, 'current', country_region, province_state, admin2,
         confirmed, deaths, recovered, lat, long_
  FROM current_reports
)"""

# Rows of each file's newest fetch, with trimmed names and canonical countries.
KEPT_ROWS_CTE = REPORT_ROWS_CTE + f""",
kept_rows AS (
  SELECT *, row_number() OVER () AS rid, {_clean('country_region')} AS c0, {_clean('province_state')} AS p0
  FROM report_rows
  WHERE (source_file, fetched_at) IN (SELECT source_file, max(fetched_at) FROM report_rows GROUP BY source_file)
),
country_named AS (
  SELECT k.*, COALESCE(m.canon, k.c0) AS country
  FROM kept_rows k
  LEFT JOIN (SELECT k2.rid, arg_min(r.canonical, r.rule_id) AS canon
             FROM kept_rows k2 JOIN name_rules r ON r.field = 'country' AND {_match('k2.c0')}
             GROUP BY k2.rid) m ON m.rid = k.rid
),
named_rows AS (
  SELECT c.*, COALESCE(m.canon, c.p0) AS province, m.canon IS NOT NULL AS province_matched
  FROM country_named c
  LEFT JOIN (SELECT c2.rid, arg_min(r.canonical, r.rule_id) AS canon
             FROM country_named c2 JOIN name_rules r ON r.field = 'province'
               AND (r.guard_country IS NULL OR r.guard_country = c2.country) AND {_match('c2.p0')}
             GROUP BY c2.rid) m ON m.rid = c.rid
)"""

# The canonical observation table.
OBSERVATIONS_CTE = KEPT_ROWS_CTE + f""",
obs AS (
  SELECT country, province,
         {_num('confirmed')} AS confirmed, {_num('deaths')} AS deaths, {_num('recovered')} AS recovered,
         CAST(try_strptime(regexp_extract(source_file, '([0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}})\\.csv$', 1), '%m-%d-%Y') AS DATE) AS ds,
         {_num('lat')} AS lat, {_num('lon')} AS lon
  FROM named_rows
)"""

# Daily totals per place and per country.
TOTALS_CTE = OBSERVATIONS_CTE + """,
place_totals AS (
  SELECT country, province, ds,
         COALESCE(SUM(confirmed), 0) AS confirmed, COALESCE(SUM(deaths), 0) AS deaths,
         COALESCE(SUM(recovered), 0) AS recovered,
         COALESCE(SUM(confirmed), 0) - (COALESCE(SUM(deaths), 0) + COALESCE(SUM(recovered), 0)) AS active
  FROM obs GROUP BY country, province, ds
),
country_totals AS (
  SELECT country, ds,
         COALESCE(SUM(confirmed), 0) AS confirmed, COALESCE(SUM(deaths), 0) AS deaths,
         COALESCE(SUM(recovered), 0) AS recovered,
         COALESCE(SUM(confirmed), 0) - (COALESCE(SUM(deaths), 0) + COALESCE(SUM(recovered), 0)) AS active
  FROM obs GROUP BY country, ds
),
strict_totals AS (
  SELECT country, ds, CASE WHEN COUNT(confirmed) = COUNT(*) THEN SUM(confirmed) END AS confirmed
  FROM obs GROUP BY country, ds
),
us_totals AS (
  SELECT * FROM place_totals WHERE country = 'United States'
)"""


def with_totals(body: str) -> str:
    return "WITH " + TOTALS_CTE + "\n" + body


def with_report_rows(body: str) -> str:
    return "WITH " + REPORT_ROWS_CTE + "\n" + body
