"""Plain SQL statements of the per-series views and feed audits, for checking the Spark plans.

DuckDB over the feed tables registered as views; they build on the
consolidation statements in ``panel_sql`` and ``analysis_sql``.
"""

from __future__ import annotations

from cumulus.plans.analysis_sql import ANALYSIS_CTES, DENIED
from cumulus.plans.panel_sql import BOM, REPORT_FILES_CTE, _valid


def _with(body: str) -> str:
    return f"WITH {ANALYSIS_CTES}\n{body}"


PREVIOUS_SNAPSHOT_SQL = _with(
    """SELECT country, state, date, LAG(date) OVER w AS prev_date, CAST(date - LAG(date) OVER w AS INT) AS gap_days,
              LAG(confirmed) OVER w, LAG(deaths) OVER w, LAG(recovered) OVER w
       FROM panel WINDOW w AS (PARTITION BY country, state ORDER BY date)"""
)

FIRST_OBSERVATIONS_SQL = _with(
    """SELECT p.country, p.state, s.first_date, s.last_date, s.n_rows, p.confirmed, p.deaths, p.recovered
       FROM (SELECT country, state, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS n_rows
             FROM panel GROUP BY 1, 2) s
       JOIN panel p ON p.country = s.country AND p.state = s.state AND p.date = s.first_date"""
)

LATEST_STATUS_SQL = _with(
    """SELECT p.country, p.state, s.as_of, CAST((SELECT MAX(date) FROM panel) - s.as_of AS INT),
              p.confirmed, p.deaths, p.recovered
       FROM (SELECT country, state, MAX(date) AS as_of FROM panel GROUP BY 1, 2) s
       JOIN panel p ON p.country = s.country AND p.state = s.state AND p.date = s.as_of"""
)

GAP_FILLED_DAILY_SQL = _with(
    """, cal AS (
         SELECT country, state, CAST(UNNEST(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS date
         FROM panel GROUP BY 1, 2
       ),
       filled AS (
         SELECT c.country, c.state, c.date, p.date IS NULL AS filled,
                LAST_VALUE(p.confirmed IGNORE NULLS) OVER w AS cc,
                LAST_VALUE(p.deaths IGNORE NULLS) OVER w AS cd,
                LAST_VALUE(p.recovered IGNORE NULLS) OVER w AS cr
         FROM cal c LEFT JOIN panel p ON p.country = c.country AND p.state = c.state AND p.date = c.date
         WINDOW w AS (PARTITION BY c.country, c.state ORDER BY c.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       )
       SELECT country, state, date, filled,
              cc - COALESCE(LAG(cc) OVER v, 0), cd - COALESCE(LAG(cd) OVER v, 0), cr - COALESCE(LAG(cr) OVER v, 0),
              cc, cd, cr
       FROM filled WINDOW v AS (PARTITION BY country, state ORDER BY date)"""
)

REPORTING_COVERAGE_SQL = _with(
    "SELECT country, date, COUNT(DISTINCT state), BOOL_OR(state = 'All') FROM panel GROUP BY 1, 2"
)

STATE_RANK_HISTORY_SQL = _with(
    """SELECT country, state, date, confirmed,
              CAST(RANK() OVER (PARTITION BY country, date ORDER BY confirmed DESC) AS INT)
       FROM panel WHERE state <> 'All'"""
)

DOUBLING_TIME_SQL = _with(
    """SELECT p.country, p.state, p.date, p.confirmed, b.base_date, CAST(p.date - b.base_date AS INT)
       FROM panel p LEFT JOIN LATERAL (
         SELECT MAX(q.date) AS base_date FROM panel q
         WHERE q.country = p.country AND q.state = p.state AND q.date < p.date AND 2 * q.confirmed <= p.confirmed
           AND p.confirmed > 0
       ) b ON TRUE"""
)

GROWTH_RATE_14D_SQL = _with(
    """, pts AS (
         SELECT p.country, p.state, l.last_date, CAST(p.date - (l.last_date - 13) AS DOUBLE) AS x,
                CASE WHEN p.confirmed + 1 > 0 THEN LN(p.confirmed + 1.0) END AS y
         FROM panel p JOIN (SELECT country, state, MAX(date) AS last_date FROM panel GROUP BY 1, 2) l
           ON p.country = l.country AND p.state = l.state
         WHERE p.date >= l.last_date - 13
       )
       SELECT country, state, last_date, CAST(regr_count(y, x) AS INT),
              CASE WHEN regr_count(y, x) >= 3 AND regr_sxx(y, x) > 0 THEN regr_slope(y, x) END
       FROM pts GROUP BY 1, 2, 3"""
)

SERIES_RESTART_JUMPS_SQL = _with(
    """, firsts AS (SELECT country, state, MIN(date) AS first_date FROM panel GROUP BY 1, 2),
       nat AS (SELECT country, first_date AS all_first FROM firsts WHERE state = 'All'),
       cands AS (SELECT DISTINCT n.country, n.all_first FROM nat n JOIN firsts f
                 ON f.country = n.country AND f.state <> 'All'),
       sw AS (SELECT c.country, MIN(f.first_date) FILTER (WHERE f.first_date > c.all_first) AS switch_date
              FROM cands c JOIN firsts f ON f.country = c.country AND f.state <> 'All' GROUP BY 1)
       SELECT sw.country, sw.switch_date,
              (SELECT arg_max(p.confirmed, p.date) FROM panel p
               WHERE p.country = sw.country AND p.state = 'All' AND p.date <= sw.switch_date)
       FROM sw"""
)

COUNTRY_LEVEL_DAILY_SQL = _with(
    f""", tot AS (
         SELECT country, date, CAST(SUM(confirmed) AS BIGINT) AS c, CAST(SUM(deaths) AS BIGINT) AS d,
                CAST(SUM(recovered) AS BIGINT) AS r
         FROM panel WHERE state NOT IN {DENIED} GROUP BY 1, 2
       )
       SELECT country, date, c - COALESCE(LAG(c) OVER w, 0), d - COALESCE(LAG(d) OVER w, 0),
              r - COALESCE(LAG(r) OVER w, 0), c, d, r
       FROM tot WINDOW w AS (PARTITION BY country ORDER BY date)"""
)

NEGATIVE_REVISIONS_SQL = _with(
    """, lagged AS (
         SELECT *, LAG(confirmed_cumulative) OVER w AS bc, LAG(deaths_cumulative) OVER w AS bd,
                LAG(recovered_cumulative) OVER w AS br
         FROM daily WINDOW w AS (PARTITION BY country, state ORDER BY date)
       )
       SELECT country, state, date, 'confirmed', confirmed, bc, confirmed_cumulative FROM lagged WHERE confirmed < 0
       UNION ALL
       SELECT country, state, date, 'deaths', deaths, bd, deaths_cumulative FROM lagged WHERE deaths < 0
       UNION ALL
       SELECT country, state, date, 'recovered', recovered, br, recovered_cumulative FROM lagged WHERE recovered < 0"""
)

REVISION_SUMMARY_BY_STATE_SQL = _with(
    """SELECT country, state, COUNT(*), COUNT(*) FILTER (WHERE confirmed < 0),
              CAST(COALESCE(-SUM(confirmed) FILTER (WHERE confirmed < 0), 0) AS BIGINT),
              CAST(COALESCE(MAX(-confirmed) FILTER (WHERE confirmed < 0), 0) AS BIGINT)
       FROM daily GROUP BY 1, 2"""
)

ROLLING_7DAY_AVERAGE_SQL = _with(
    """SELECT country, state, date, SUM(confirmed) OVER w / 7.0, SUM(deaths) OVER w / 7.0, CAST(COUNT(*) OVER w AS INT)
       FROM daily
       WINDOW w AS (PARTITION BY country, state ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""
)

ACTIVE_CASES_SQL = _with(
    """SELECT country, state, date, confirmed_cumulative - deaths_cumulative - recovered_cumulative,
              confirmed - deaths - recovered
       FROM daily"""
)

STATE_SHARE_OF_COUNTRY_SQL = _with(
    """SELECT country, state, date, confirmed, t, CASE WHEN t > 0 THEN confirmed / t END
       FROM (SELECT *, CAST(SUM(confirmed) OVER (PARTITION BY country, date) AS BIGINT) AS t
             FROM daily WHERE state <> 'All')"""
)

WEEKLY_STATE_TOTALS_SQL = _with(
    """SELECT country, state, CAST(date_trunc('week', date) AS DATE), CAST(SUM(confirmed) AS BIGINT),
              CAST(SUM(deaths) AS BIGINT), CAST(SUM(recovered) AS BIGINT), CAST(COUNT(*) AS INT)
       FROM daily GROUP BY 1, 2, 3"""
)

WEEKLY_COUNTRY_TOTALS_SQL = _with(
    """SELECT country, CAST(date_trunc('week', date) AS DATE), CAST(SUM(confirmed) AS BIGINT),
              CAST(SUM(deaths) AS BIGINT), CAST(SUM(recovered) AS BIGINT)
       FROM series WHERE NOT ((country = 'US' AND date = DATE '2021-02-23') OR (country = 'India' AND date = DATE '2020-06-10'))
       GROUP BY 1, 2"""
)

PEAK_DAY_PER_STATE_SQL = _with(
    """SELECT country, state, date, confirmed FROM (
         SELECT *, ROW_NUMBER() OVER (PARTITION BY country, state ORDER BY confirmed DESC, date) AS rk FROM daily
       ) WHERE rk = 1"""
)

STALE_SERIES_SQL = _with(
    """, flagged AS (
         SELECT country, state, date, confirmed_cumulative AS v, confirmed = 0 AS flat,
                ROW_NUMBER() OVER (PARTITION BY country, state ORDER BY date)
                - ROW_NUMBER() OVER (PARTITION BY country, state, confirmed = 0 ORDER BY date) AS island
         FROM daily
       )
       SELECT country, state, MIN(date), MAX(date), COUNT(*), MIN(v)
       FROM flagged WHERE flat GROUP BY country, state, island HAVING COUNT(*) >= 7"""
)

COUNTY_DAILY_INCREMENTS_SQL = _with(
    """, cty AS (
         SELECT country_region AS country, province_state AS state, admin2, date,
                CAST(COALESCE(SUM(confirmed), 0) AS BIGINT) AS c, CAST(COALESCE(SUM(deaths), 0) AS BIGINT) AS d,
                CAST(COALESCE(SUM(recovered), 0) AS BIGINT) AS r
         FROM g_typed WHERE admin2 IS NOT NULL AND province_state IS NOT NULL AND country_region IS NOT NULL
         GROUP BY 1, 2, 3, 4
       )
       SELECT country, state, admin2, date, c - COALESCE(LAG(c) OVER w, 0), d - COALESCE(LAG(d) OVER w, 0),
              r - COALESCE(LAG(r) OVER w, 0), c, d, r
       FROM cty WINDOW w AS (PARTITION BY country, state, admin2 ORDER BY date)"""
)

COUNTY_HOTSPOTS_SQL = _with(
    """, cty AS (
         SELECT country_region AS country, province_state AS state, admin2, date,
                CAST(COALESCE(SUM(confirmed), 0) AS BIGINT) AS c
         FROM g_typed WHERE admin2 IS NOT NULL AND province_state IS NOT NULL AND country_region IS NOT NULL
         GROUP BY 1, 2, 3, 4
       ),
       inc AS (
         SELECT country, state, admin2, date, c - COALESCE(LAG(c) OVER w, 0) AS ci
         FROM cty WINDOW w AS (PARTITION BY country, state, admin2 ORDER BY date)
       ),
       sums AS (
         SELECT country, state, admin2, CAST(SUM(ci) AS BIGINT) AS s FROM inc
         WHERE date >= (SELECT MAX(date) FROM inc) - 6 GROUP BY 1, 2, 3
       )
       SELECT CAST(rk AS INT), country, state, admin2, s FROM (
         SELECT *, ROW_NUMBER() OVER (ORDER BY s DESC, country, state, admin2) AS rk FROM sums) WHERE rk <= 20"""
)

ALIAS_AUDIT_SQL = _with(
    """SELECT country_region,
              CASE WHEN country_region IN ('Mainland China', 'Hong Kong', 'Macau') THEN 'China' ELSE country_region END,
              COUNT(*), COUNT(DISTINCT file_path), MIN(date), MAX(date)
       FROM g_scan GROUP BY country_region"""
)

_LINES = f"""
lines AS (
  SELECT f.feed, g.file_path, g.confirmed, g.deaths, g.recovered
  FROM global_reports g JOIN files f ON f.file_path = g.file_path AND f.feed = 'global'
  UNION ALL
  SELECT f.feed, u.file_path, u.confirmed, u.deaths, u.recovered
  FROM us_reports u JOIN files f ON f.file_path = u.file_path AND f.feed = 'us'
)"""

COUNT_TOKEN_VALIDATION_SQL = f"WITH {REPORT_FILES_CTE},{_LINES}\n" + " UNION ALL ".join(
    f"SELECT feed, file_path, '{m}', {m}, COUNT(*) FROM lines WHERE NOT {_valid(m)} GROUP BY 1, 2, 3, 4"
    for m in ("confirmed", "deaths", "recovered")
)

DUPLICATE_ROW_STATS_SQL = _with(
    f""", raw AS (
         SELECT file_path, COUNT(*) AS lines,
                COUNT(*) FILTER (WHERE {_valid('confirmed')} AND {_valid('deaths')} AND {_valid('recovered')}) AS valid
         FROM (SELECT file_path, confirmed, deaths, recovered FROM global_reports
               UNION ALL SELECT file_path, confirmed, deaths, recovered FROM us_reports) GROUP BY 1
       ),
       kept AS (
         SELECT file_path, COUNT(*) AS kept FROM (SELECT file_path FROM g_typed UNION ALL SELECT file_path FROM u_scan)
         GROUP BY 1
       )
       SELECT f.file_path, f.feed, COALESCE(r.lines, 0), COALESCE(r.valid, 0), COALESCE(k.kept, 0),
              COALESCE(r.valid, 0) - COALESCE(k.kept, 0)
       FROM files f LEFT JOIN raw r USING (file_path) LEFT JOIN kept k USING (file_path)"""
)

NAME_VARIANTS_SQL = _with(
    """, names AS (
         SELECT country, state, COUNT(*) AS n FROM (
           SELECT CASE WHEN country_region IN ('Mainland China', 'Hong Kong', 'Macau') THEN 'China'
                       ELSE country_region END AS country, province_state AS state FROM g_scan
           UNION ALL SELECT country_region, province_state FROM u_scan
         ) WHERE country IS NOT NULL AND state IS NOT NULL GROUP BY 1, 2
       )
       SELECT country, lower(regexp_replace(state, '^\\s+|\\s+$', '', 'g')) AS norm, list_sort(list(state)),
              CAST(SUM(n) AS BIGINT)
       FROM names GROUP BY 1, 2 HAVING COUNT(*) > 1"""
)

ATTRIBUTE_COVERAGE_SQL = _with(
    """SELECT COALESCE(f.country, a.country), COALESCE(f.state, a.state), f.country IS NOT NULL, a.country IS NOT NULL
       FROM (SELECT DISTINCT country, state FROM by_country) f
       FULL JOIN (SELECT DISTINCT country, state FROM region_stats WHERE state <> 'All') a
         ON f.country = a.country AND f.state = a.state"""
)

STATE_NAME_COLLISIONS_SQL = _with(
    """SELECT state, list_sort(list(DISTINCT country)) FROM (
         SELECT state, country FROM panel UNION ALL SELECT state, country FROM region_stats
       ) WHERE state <> 'All' GROUP BY state HAVING COUNT(DISTINCT country) > 1"""
)

ATTRIBUTE_VALIDATION_SQL = """
WITH r AS (SELECT *, COUNT(*) OVER (PARTITION BY country, state) AS copies FROM region_stats)
SELECT DISTINCT country, state, rule FROM (
  SELECT country, state, 'population' AS rule FROM r WHERE population IS NULL OR population <= 0
  UNION ALL SELECT country, state, 'urban_range' FROM r WHERE urban_pct IS NULL OR urban_pct < 0 OR urban_pct > 100
  UNION ALL SELECT country, state, 'share_sum' FROM r
    WHERE urban_pct IS NULL OR rural_pct IS NULL OR abs(urban_pct + rural_pct - 100) > 0.01
  UNION ALL SELECT country, state, 'hdi_range' FROM r WHERE hdi IS NULL OR hdi < 0 OR hdi > 1
  UNION ALL SELECT country, state, 'duplicate' FROM r WHERE copies > 1
)"""

FEED_RECONCILIATION_SQL = _with(
    """, gl AS (
         SELECT province_state AS state, date, CAST(COALESCE(SUM(confirmed), 0) AS BIGINT) AS gc,
                CAST(COALESCE(SUM(deaths), 0) AS BIGINT) AS gd
         FROM g_scan WHERE country_region = 'US' AND province_state IS NOT NULL AND date >= DATE '2020-04-12'
         GROUP BY 1, 2
       ),
       us AS (SELECT state, date, confirmed AS uc, deaths AS ud FROM us_feed WHERE country = 'US' AND date >= DATE '2020-04-12')
       SELECT COALESCE(gl.state, us.state), COALESCE(gl.date, us.date), gc, uc, uc - gc, gd, ud, ud - gd
       FROM gl FULL JOIN us ON gl.state = us.state AND gl.date = us.date"""
)

_TS = r"""CASE
  WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(t, '%m/%d/%Y %H:%M')
  WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(t, '%m/%d/%y %H:%M')
  WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%Y-%m-%dT%H:%M:%S')
  WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
END"""

LAST_UPDATE_NORMALIZED_SQL = f"""WITH {REPORT_FILES_CTE},
texts AS (
  SELECT f.feed, g.last_update AS t FROM global_reports g JOIN files f ON f.file_path = g.file_path AND f.feed = 'global'
  UNION ALL
  SELECT f.feed, u.last_update FROM us_reports u JOIN files f ON f.file_path = u.file_path AND f.feed = 'us'
)
SELECT feed, t, {_TS}, COUNT(*) FROM texts WHERE t IS NOT NULL GROUP BY feed, t"""

STALE_UNIT_ROWS_SQL = f"""WITH {REPORT_FILES_CTE},
texts AS (
  SELECT g.file_path, f.date, g.last_update AS t FROM global_reports g
  JOIN files f ON f.file_path = g.file_path AND f.feed = 'global'
)
SELECT file_path, date, COUNT(*), COUNT(*) FILTER (WHERE ({_TS}) IS NULL),
       COUNT(*) FILTER (WHERE date - CAST(({_TS}) AS DATE) > 1)
FROM texts GROUP BY 1, 2"""

REPORT_FILE_DATES_SQL = f"""WITH {REPORT_FILES_CTE}
SELECT n.file_path, n.feed, n.name LIKE '%.csv', f.date, n.published_at
FROM named n LEFT JOIN files f USING (file_path)"""

LAYOUT_CHECK_SQL = f"""WITH {REPORT_FILES_CTE},
w AS (
  SELECT n.file_path, n.feed, CAST(len(string_split(regexp_replace(n.header, '^{BOM}', ''), ',')) AS INT) AS width
  FROM named n WHERE n.name LIKE '%.csv'
),
l AS (
  SELECT *, CASE WHEN feed = 'global' AND width IN (6, 8) THEN 'legacy'
                 WHEN feed = 'global' AND width IN (12, 14) THEN 'modern'
                 WHEN feed = 'us' AND width >= 8 THEN 'us' ELSE 'unknown' END AS layout
  FROM w
)
SELECT file_path, feed, width, layout, layout <> 'unknown' FROM l"""

LAYOUT_DRIFT_SUMMARY_SQL = f"""WITH {REPORT_FILES_CTE}
SELECT n.feed, CAST(len(string_split(regexp_replace(n.header, '^{BOM}', ''), ',')) AS INT) AS width,
       COUNT(*), MIN(f.date), MAX(f.date), COUNT(*) FILTER (WHERE starts_with(n.header, '{BOM}'))
FROM named n JOIN files f USING (file_path) GROUP BY 1, 2"""

MISSING_REPORT_DATES_SQL = f"""WITH {REPORT_FILES_CTE},
span AS (SELECT feed, MIN(date) AS lo, MAX(date) AS hi FROM files WHERE date IS NOT NULL GROUP BY feed),
days AS (SELECT feed, CAST(UNNEST(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT feed, day FROM days d
WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.feed = d.feed AND f.date = d.day)"""

LATE_FILE_REPORT_SQL = f"""WITH {REPORT_FILES_CTE},
dated AS (
  SELECT *, epoch(published_at - CAST(date + 1 AS TIMESTAMP)) / 3600.0 AS late_hours FROM files WHERE date IS NOT NULL
)
SELECT a.file_path, a.feed, a.date, a.published_at, a.late_hours,
       (SELECT COUNT(*) FROM dated b WHERE b.feed = a.feed AND b.date > a.date AND b.published_at < a.published_at)
FROM dated a WHERE a.late_hours > 24"""

FEED_LANDING_DELAY_SQL = f"""WITH {REPORT_FILES_CTE},
dated AS (
  SELECT feed, CAST(date_trunc('month', date) AS DATE) AS month,
         epoch(published_at - CAST(date + 1 AS TIMESTAMP)) / 3600.0 AS h
  FROM files WHERE date IS NOT NULL
)
SELECT feed, month, COUNT(*), quantile_cont(h, 0.5), MAX(h), COUNT(*) FILTER (WHERE h > 24)
FROM dated GROUP BY 1, 2"""

SCAN_ATTRIBUTES_SQL = "SELECT country, state, population, urban_pct, rural_pct, hdi, gdp_ppp_bn FROM region_stats"

PANEL_KEY_CHECK_SQL = _with(
    """SELECT country, state, date, COUNT(*), list_sort(list(DISTINCT source)) FROM spliced
       WHERE country IN ('US', 'China', 'India') GROUP BY 1, 2, 3 HAVING COUNT(*) > 1"""
)


SUSPECT_DAYS_SQL = _with(
    """, judged AS (
         SELECT 'state' AS level, country, state, date, confirmed, deaths, recovered FROM kept_daily
         UNION ALL
         SELECT 'country', country, 'All', date, SUM(confirmed), SUM(deaths), SUM(recovered) FROM kept_daily GROUP BY country, date
       ),
       long AS (UNPIVOT judged ON confirmed, deaths, recovered INTO NAME measure VALUE value),
       pairs AS (
         SELECT a.*, b.value AS near
         FROM long a JOIN long b ON a.level = b.level AND a.country = b.country AND a.state = b.state AND a.measure = b.measure
          AND b.date BETWEEN a.date - 7 AND a.date + 7 AND b.date <> a.date
       ),
       middles AS (
         SELECT level, country, state, date, measure, MEDIAN(near) AS expected
         FROM pairs GROUP BY ALL HAVING COUNT(*) >= 7
       ),
       spreads AS (
         SELECT level, country, state, date, measure, value, expected, GREATEST(MEDIAN(ABS(near - expected)), 1) AS spread
         FROM pairs JOIN middles USING (level, country, state, date, measure) GROUP BY ALL
       )
       SELECT level, country, state, date, measure, CAST(value AS BIGINT), expected, spread
       FROM spreads WHERE ABS(value - expected) > 10 * spread"""
)

US_COUNTY_CTE = """, us AS (
         SELECT * FROM g_typed WHERE country_region = 'US' AND province_state IS NOT NULL AND admin2 IS NOT NULL
       )"""

COUNTY_DROPOUT_REPAIR_SQL = _with(
    US_COUNTY_CTE + """, counts AS (
         SELECT TRIM(province_state, ' ') AS state, TRIM(admin2, ' ') AS county, date, SUM(confirmed) AS c, SUM(deaths) AS d
         FROM us GROUP BY 1, 2, 3
       ),
       spans AS (SELECT state, county, MIN(date) AS lo, MAX(date) AS hi FROM counts GROUP BY 1, 2),
       days AS (SELECT DISTINCT date AS day FROM files WHERE feed = 'global' AND date IS NOT NULL),
       filled AS (
         SELECT s.state, day, c, d, COALESCE(LAST_VALUE(c IGNORE NULLS) OVER w, 0) AS known_c, COALESCE(LAST_VALUE(d IGNORE NULLS) OVER w, 0) AS known_d
         FROM spans s JOIN days ON day BETWEEN lo AND hi
         LEFT JOIN counts k ON k.state = s.state AND k.county = s.county AND k.date = day
         WINDOW w AS (PARTITION BY s.state, s.county ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       )
       SELECT state, day, COUNT(*), COUNT(*) FILTER (c IS NULL OR d IS NULL), CAST(COALESCE(SUM(c), 0) AS BIGINT),
              CAST(COALESCE(SUM(d), 0) AS BIGINT), CAST(SUM(known_c) AS BIGINT), CAST(SUM(known_d) AS BIGINT)
       FROM filled GROUP BY 1, 2"""
)

INCIDENCE_BY_COUNTY_SIZE_SQL = _with(
    US_COUNTY_CTE + """, totals AS (
         SELECT province_state AS state, admin2, date, COALESCE(SUM(confirmed), 0) AS c, COALESCE(SUM(deaths), 0) AS d,
                BOOL_AND(COALESCE(confirmed > 0 AND incident_rate > 0 AND isfinite(incident_rate), FALSE)) AS usable,
                SUM(CASE WHEN incident_rate > 0 THEN confirmed / incident_rate * 100000 END) AS people
         FROM us GROUP BY 1, 2, 3
       ),
       sizes AS (SELECT state, admin2, ARG_MAX(people, date) AS people FROM totals WHERE usable GROUP BY 1, 2),
       steps AS (
         SELECT state, admin2, date, c - LAG(c) OVER w AS c, d - LAG(d) OVER w AS d, ROW_NUMBER() OVER w AS nth
         FROM totals WINDOW w AS (PARTITION BY state, admin2 ORDER BY date)
       ),
       weeks AS (
         SELECT state, admin2, people, CAST(date_trunc('week', date) AS DATE) AS week, SUM(c) AS c, SUM(d) AS d
         FROM steps JOIN sizes USING (state, admin2) WHERE nth > 1 GROUP BY ALL
       )
       SELECT CASE WHEN people < 50000 THEN 'under 50k' WHEN people < 250000 THEN '50k to 250k' WHEN people < 1000000 THEN '250k to 1m'
                   ELSE '1m and over' END, week, COUNT(*), SUM(people), CAST(SUM(c) AS BIGINT), CAST(SUM(d) AS BIGINT),
              SUM(c) / SUM(people) * 100000, SUM(d) / SUM(people) * 100000
       FROM weeks GROUP BY 1, 2"""
)
