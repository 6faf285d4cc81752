"""Plain SQL statements of the analyses, for checking the Spark plans.

They extend the consolidation statements in ``panel_sql`` and run on DuckDB
over the same views.
"""

from __future__ import annotations

from cumulus.plans.panel_sql import SCAN_CTES

COLS = ("confirmed", "deaths", "recovered", "population", "urban_pct", "rural_pct", "hdi")
DENIED = (
    "('American Samoa', 'Dadar Nagar Haveli', 'Diamond Princess', 'Grand Princess', 'Guam', "
    "'Northern Mariana Islands', 'Recovered', 'Unknown', 'Virgin Islands', 'Wuhan Evacuee')"
)

ANALYSIS_CTES = SCAN_CTES + f""",
kept_daily AS (
  SELECT * FROM daily WHERE state NOT IN {DENIED}
),
state_tot AS (
  SELECT state, CAST(SUM(confirmed) AS BIGINT) AS confirmed, CAST(SUM(deaths) AS BIGINT) AS deaths,
         CAST(SUM(recovered) AS BIGINT) AS recovered
  FROM kept_daily GROUP BY state HAVING state <> 'All'
),
profile AS (
  SELECT t.state, t.confirmed, t.deaths, t.recovered, a.population, a.urban_pct, a.rural_pct, a.hdi
  FROM state_tot t LEFT JOIN (SELECT * FROM region_stats WHERE state <> 'All') a ON t.state = a.state
),
cs_tot AS (
  SELECT country, state, CAST(SUM(confirmed) AS BIGINT) AS confirmed, CAST(SUM(deaths) AS BIGINT) AS deaths,
         CAST(SUM(recovered) AS BIGINT) AS recovered
  FROM kept_daily GROUP BY country, state HAVING state <> 'All'
),
by_country AS (
  SELECT t.*, a.population, a.urban_pct, a.rural_pct, a.hdi, a.gdp_ppp_bn
  FROM cs_tot t LEFT JOIN (SELECT DISTINCT * FROM region_stats WHERE state <> 'All') a
    ON t.country = a.country AND t.state = a.state
),
series AS (
  SELECT country, date, CAST(SUM(confirmed) AS BIGINT) AS confirmed, CAST(SUM(deaths) AS BIGINT) AS deaths,
         CAST(SUM(recovered) AS BIGINT) AS recovered
  FROM kept_daily GROUP BY country, date
),
ordered AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY state, population NULLS FIRST, urban_pct NULLS FIRST,
                                        rural_pct NULLS FIRST, hdi NULLS FIRST) AS pos
  FROM profile
),
adjacent AS (
  SELECT pos, state, {", ".join(f"{c} - LAG({c}) OVER (ORDER BY pos) AS {c}" for c in COLS)}
  FROM ordered
)"""


def _with(body: str) -> str:
    return f"WITH {ANALYSIS_CTES}\n{body}"


def _corr_cells(source: str, by: str = "") -> str:
    key = f"{by}, " if by else ""
    parts = []
    for x in COLS:
        for y in COLS:
            parts.append(
                f"SELECT {key}'{x}' AS x, '{y}' AS y, CAST(regr_count({y}, {x}) AS BIGINT) AS n, "
                f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
                f"THEN corr({y}, {x}) END AS r FROM {source}" + (f" GROUP BY {by}" if by else "")
            )
    return "\nUNION ALL\n".join(parts)


def _histogram(source: str) -> str:
    unpivot = " UNION ALL ".join(f"SELECT '{c}' AS col, CAST({c} AS DOUBLE) AS v FROM {source}" for c in COLS)
    return f"""
, vals AS (SELECT * FROM ({unpivot}) u WHERE v IS NOT NULL),
rng AS (
  SELECT col, CASE WHEN MIN(v) = MAX(v) THEN MIN(v) - 0.5 ELSE MIN(v) END AS lo,
         CASE WHEN MIN(v) = MAX(v) THEN MAX(v) + 0.5 ELSE MAX(v) END AS hi
  FROM vals GROUP BY col
),
cnt AS (
  SELECT r.col, CAST(LEAST(FLOOR((v - lo) * 50 / (hi - lo)), 49) AS INT) AS bin, COUNT(*) AS n
  FROM vals JOIN rng r USING (col) GROUP BY 1, 2
)
SELECT r.col AS "column", CAST(b.bin AS INT) AS bin, r.lo, r.hi, CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM rng r CROSS JOIN (SELECT range AS bin FROM range(50)) b
LEFT JOIN cnt c ON c.col = r.col AND c.bin = b.bin"""


STATE_PROFILE_SQL = _with("SELECT * FROM profile")
STATE_TOTALS_BY_COUNTRY_SQL = _with("SELECT * FROM by_country")
COUNTRY_SERIES_SQL = _with(
    "SELECT * FROM series WHERE NOT ((country = 'US' AND date = DATE '2021-02-23') "
    "OR (country = 'India' AND date = DATE '2020-06-10'))"
)
DEATHS_BY_COUNTRY_SQL = _with(
    "SELECT country, CAST(SUM(confirmed) AS BIGINT), CAST(SUM(deaths) AS BIGINT), CAST(SUM(recovered) AS BIGINT), "
    "COUNT(*) FROM cs_tot GROUP BY country"
)
URBAN_RURAL_SPLIT_SQL = _with(
    """SELECT country, area, SUM(confirmed * share), SUM(deaths * share), COUNT(*) FROM (
         SELECT t.country, t.confirmed, t.deaths, 'urban' AS area, a.urban_pct / 100 AS share
         FROM cs_tot t JOIN (SELECT DISTINCT * FROM region_stats WHERE state <> 'All') a USING (country, state)
         UNION ALL
         SELECT t.country, t.confirmed, t.deaths, 'rural' AS area, a.rural_pct / 100 AS share
         FROM cs_tot t JOIN (SELECT DISTINCT * FROM region_stats WHERE state <> 'All') a USING (country, state)
       ) s WHERE share IS NOT NULL GROUP BY country, area"""
)
PER_CAPITA_RATES_SQL = _with(
    "SELECT country, state, confirmed * 100000.0 / population, deaths * 100000.0 / population, "
    "CASE WHEN confirmed > 0 THEN deaths / confirmed END FROM by_country WHERE population > 0"
)
TOP_STATES_BY_CONFIRMED_SQL = _with(
    "SELECT country, CAST(rk AS INT), state, confirmed, deaths FROM ("
    "SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY confirmed DESC, state) AS rk FROM by_country) "
    "WHERE rk <= 10"
)
CORRELATION_CELLS_SQL = _with(_corr_cells("profile"))
CORRELATION_BY_COUNTRY_SQL = _with(_corr_cells("by_country", "country"))
ADJACENT_DIFFERENCE_SQL = _with("SELECT * FROM adjacent")
DIFFERENCE_HISTOGRAM_SQL = _with("SELECT 1").replace("\nSELECT 1", _histogram("adjacent"))
VALUE_HISTOGRAM_SQL = _with("SELECT 1").replace("\nSELECT 1", _histogram("profile"))

CORRELATION_MATRIX_WIDE_SQL = _with(
    ", cells AS (\n" + _corr_cells("profile") + "\n)\n"
    "SELECT CAST(list_position(['" + "', '".join(COLS) + "'], x) AS INT), x, "
    + ", ".join(f"MAX(r) FILTER (WHERE y = '{c}')" for c in COLS)
    + " FROM cells GROUP BY x"
)
