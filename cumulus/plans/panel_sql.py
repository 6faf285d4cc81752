"""Plain SQL statements of the consolidation, for checking the Spark plans.

Each constant is a DuckDB query over the feed tables registered as views
under their own names (``report_files``, ``global_reports``, ``us_reports``,
``region_stats``). They restate the rules directly, one CTE per step, and are
used by the tests to compare against the DataFrame plans.
"""

from __future__ import annotations

BOM = "﻿"
MISSING = "('', 'NA', 'N/A', 'n/a', 'NaN')"
WHOLE = r"'-?[0-9]+(\.0*)?'"


def _value(tok: str) -> str:
    return (
        f"CASE WHEN {tok} IS NULL OR {tok} IN {MISSING} THEN NULL "
        f"WHEN regexp_full_match({tok}, {WHOLE}) THEN TRY_CAST(regexp_extract({tok}, '^(-?[0-9]+)', 1) AS BIGINT) END"
    )


def _valid(tok: str) -> str:
    return f"({tok} IS NULL OR {tok} IN {MISSING} OR ({_value(tok)}) IS NOT NULL)"


REPORT_FILES_CTE = rf"""
named AS (
  SELECT *, regexp_extract(file_path, '([^/]*)$', 1) AS name FROM report_files
),
files AS (
  SELECT file_path, feed, published_at,
         CASE WHEN regexp_full_match(name, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}\.csv')
              THEN CAST(try_strptime(regexp_extract(name, '^(.*)\.csv$', 1), '%m-%d-%Y') AS DATE) END AS date
  FROM named WHERE name LIKE '%.csv'
)"""

SCAN_CTES = REPORT_FILES_CTE + f""",
g_typed AS (
  SELECT DISTINCT g.file_path, f.date, fips, admin2, province_state, country_region, last_update, lat, long_,
         {_value('confirmed')} AS confirmed, {_value('deaths')} AS deaths, {_value('recovered')} AS recovered,
         CASE WHEN {_valid('active')} THEN CAST({_value('active')} AS VARCHAR) ELSE active END AS active,
         combined_key, incident_rate, case_fatality_ratio
  FROM global_reports g JOIN files f ON g.file_path = f.file_path AND f.feed = 'global'
  WHERE {_valid('confirmed')} AND {_valid('deaths')} AND {_valid('recovered')}
),
g_scan AS (
  SELECT file_path, date, province_state, country_region, confirmed, deaths, recovered FROM g_typed
),
u_scan AS (
  SELECT DISTINCT u.file_path, f.date, province_state, country_region,
         {_value('confirmed')} AS confirmed, {_value('deaths')} AS deaths, {_value('recovered')} AS recovered
  FROM us_reports u JOIN files f ON u.file_path = f.file_path AND f.feed = 'us'
  WHERE {_valid('confirmed')} AND {_valid('deaths')} AND {_valid('recovered')}
),
g_fixed AS (
  SELECT date,
         CASE WHEN country_region IN ('Mainland China', 'Hong Kong', 'Macau') THEN 'China' ELSE country_region END AS country,
         province_state AS state, confirmed, deaths, recovered
  FROM g_scan
),
g_keys AS (
  SELECT date, country,
         CASE WHEN country = 'India' AND state IS NULL THEN 'All' ELSE state END AS state,
         confirmed, deaths, recovered
  FROM g_fixed
),
rest AS (
  SELECT country, state, date,
         CAST(COALESCE(SUM(confirmed), 0) AS BIGINT) AS confirmed,
         CAST(COALESCE(SUM(deaths), 0) AS BIGINT) AS deaths,
         CAST(COALESCE(SUM(recovered), 0) AS BIGINT) AS recovered
  FROM g_keys WHERE country IS DISTINCT FROM 'US' AND country IS NOT NULL AND state IS NOT NULL
  GROUP BY 1, 2, 3
),
us_early AS (
  SELECT country, state, date,
         CAST(COALESCE(SUM(confirmed), 0) AS BIGINT) AS confirmed,
         CAST(COALESCE(SUM(deaths), 0) AS BIGINT) AS deaths,
         CAST(COALESCE(SUM(recovered), 0) AS BIGINT) AS recovered
  FROM (SELECT country, CASE WHEN date <= DATE '2020-03-21' THEN 'All' ELSE state END AS state, date,
               confirmed, deaths, recovered
        FROM g_keys WHERE country = 'US' AND date BETWEEN DATE '2020-01-22' AND DATE '2020-04-11') t
  WHERE state IS NOT NULL
  GROUP BY 1, 2, 3
),
us_feed AS (
  SELECT country_region AS country, province_state AS state, date,
         CAST(COALESCE(SUM(confirmed), 0) AS BIGINT) AS confirmed,
         CAST(COALESCE(SUM(deaths), 0) AS BIGINT) AS deaths,
         CAST(COALESCE(SUM(recovered), 0) AS BIGINT) AS recovered
  FROM u_scan WHERE country_region IS NOT NULL AND province_state IS NOT NULL
  GROUP BY 1, 2, 3
),
spliced AS (
  SELECT 'global' AS source, * FROM rest
  UNION ALL SELECT 'global_us_early' AS source, * FROM us_early
  UNION ALL SELECT 'us' AS source, * FROM us_feed
),
panel AS (
  SELECT country, state, date, confirmed, deaths, recovered FROM spliced
  WHERE country IN ('US', 'China', 'India')
),
daily AS (
  SELECT country, state, date,
         confirmed - COALESCE(LAG(confirmed) OVER w, 0) AS confirmed,
         deaths - COALESCE(LAG(deaths) OVER w, 0) AS deaths,
         recovered - COALESCE(LAG(recovered) OVER w, 0) AS recovered,
         confirmed AS confirmed_cumulative, deaths AS deaths_cumulative, recovered AS recovered_cumulative
  FROM panel
  WINDOW w AS (PARTITION BY country, state ORDER BY date)
)"""


def _with(body: str) -> str:
    return f"WITH {SCAN_CTES}\n{body}"


SCAN_GLOBAL_REPORTS_SQL = _with("SELECT * FROM g_scan")
SCAN_US_REPORTS_SQL = _with("SELECT * FROM u_scan")
GLOBAL_FEED_STATES_SQL = _with("SELECT * FROM rest")
US_EARLY_STATES_SQL = _with("SELECT * FROM us_early")
US_FEED_STATES_SQL = _with("SELECT * FROM us_feed")
SPLICE_SOURCES_SQL = _with("SELECT * FROM spliced")
BUILD_PANEL_SQL = _with("SELECT * FROM panel")
DAILY_WITH_CUMULATIVE_SQL = _with("SELECT * FROM daily")
