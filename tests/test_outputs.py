"""Queries without a plain SQL statement, exports, merges and plan shapes."""

import datetime as dt
import glob
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus import jobs
from cumulus.config import DEFAULT
from cumulus.plans import merge as M
from cumulus.plans.panel import build_panel, sorted_lines
from cumulus.sources import reports as R
from cumulus.sources.tables import FeedTables
from tests.conftest import duck, rows_of, sql_rows
from cumulus.plans import panel_sql


def test_approx_increment_quantiles_rank_bound(spark, data_dir):
    got = jobs.approx_increment_quantiles(spark, data_dir).collect()
    daily = jobs.daily_with_cumulative(spark, data_dir).select("country", "confirmed").collect()
    by_country = {}
    for r in daily:
        by_country.setdefault(r.country, []).append(r.confirmed)
    assert {r.country for r in got} == set(by_country)
    for r in got:
        values = sorted(by_country[r.country])
        n = len(values)
        assert r.n == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks, "value must be an increment of the country"
        assert any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks)


def test_approx_units_per_day_within_five_percent(spark, data_dir):
    got = {r.file_path: (r.rows, r.units) for r in jobs.approx_units_per_day(spark, data_dir).collect()}
    exact = sql_rows(
        data_dir,
        panel_sql._with(
            "SELECT file_path, COUNT(*), COUNT(DISTINCT (country_region, province_state, admin2)) FROM g_typed GROUP BY 1"
        ).replace("(country_region, province_state, admin2)", "row(country_region, province_state, admin2)"),
    )
    assert len(got) == len(exact)
    for (path, rows, units), _ in exact.items():
        assert got[path][0] == rows
        assert abs(got[path][1] - units) <= 0.05 * units


def _pava(y):
    blocks = [[float(v), 1] for v in y]
    merged = []
    for b in blocks:
        merged.append(b)
        while len(merged) > 1 and merged[-2][0] > merged[-1][0]:
            (m2, w2), (m1, w1) = merged[-2], merged[-1]
            merged[-2:] = [[(m2 * w2 + m1 * w1) / (w2 + w1), w2 + w1]]
    return [m for m, w in merged for _ in range(w)]


def test_monotone_cumulative_repair(spark, data_dir):
    rows = jobs.monotone_cumulative_repair(spark, data_dir).collect()
    panel = jobs.build_panel(spark, data_dir).collect()
    assert len(rows) == len(panel)
    series = {}
    for r in rows:
        series.setdefault((r.country, r.state), []).append((r.date, r.confirmed, r.repaired))
    for points in series.values():
        points.sort()
        y = [p[1] for p in points]
        fit = [p[2] for p in points]
        assert all(a <= b + 1e-9 for a, b in zip(fit, fit[1:]))
        assert sum(fit) == pytest.approx(sum(y))
        assert np.allclose(fit, _pava(y))
        if all(a <= b for a, b in zip(y, y[1:])):
            assert fit == [float(v) for v in y]


DAILY_SQL = panel_sql.DAILY_WITH_CUMULATIVE_SQL


def test_write_partitioned_by_country(spark, data_dir, tmp_path):
    out = str(tmp_path / "by_country")
    back = jobs.write_partitioned_by_country(spark, data_dir, out_dir=out)
    assert rows_of(back) == sql_rows(data_dir, DAILY_SQL)
    assert {os.path.basename(p) for p in glob.glob(f"{out}/country=*")} == {"country=China", "country=India", "country=US"}


def test_merge_equals_full_build_and_is_idempotent(spark, data_dir, tmp_path):
    t = FeedTables.load(spark, data_dir)
    path = str(tmp_path / "panel")
    before = F.col("published_at") < F.lit(jobs.MERGE_CUTOFF)
    M.write_panel(spark, t, DEFAULT, path, before)
    later = t.report_files.filter(~before)
    M.merge_files(spark, t, DEFAULT, path, later)
    first = rows_of(M.read_panel(spark, path))
    assert first == rows_of(build_panel(t, DEFAULT))
    M.merge_files(spark, t, DEFAULT, path, later)
    assert rows_of(M.read_panel(spark, path)) == first


def test_end_to_end_writes_every_output(spark, data_dir, tmp_path):
    out = str(tmp_path / "batch")
    daily = jobs.end_to_end(spark, data_dir, out_dir=out)
    assert rows_of(daily) == sql_rows(data_dir, DAILY_SQL)
    for name in ("daily", "summary", "state_profile", "country_series", "correlation_matrix",
                 "adjacent_difference", "difference_histogram", "quarantine"):
        assert os.path.exists(f"{out}/{name}/_SUCCESS"), name
    assert len(glob.glob(f"{out}/correlation_matrix/part-*.csv")) == 1


def test_correlation_matrix_wide(spark, data_dir, tmp_path):
    from cumulus.plans import analysis_sql

    got = jobs.correlation_matrix_wide(spark, data_dir, out_dir=str(tmp_path / "m"))
    assert rows_of(got) == sql_rows(data_dir, analysis_sql.CORRELATION_MATRIX_WIDE_SQL)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_plan_has_one_window_and_no_python(spark, data_root):
    plan = _plan(jobs.daily_with_cumulative(spark, f"{data_root}/sf0.001"))
    assert plan.count("Window ") + plan.count("Window(") >= 1
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_attribute_join_is_broadcast(spark, data_root):
    plan = _plan(jobs.state_profile(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_panel_and_quarantine_come_from_one_read_of_each_feed(spark, data_dir, tmp_path):
    t = FeedTables.load(spark, data_dir)
    tables, quarantine = sorted_lines(t, DEFAULT, str(tmp_path / "lines"))
    assert rows_of(build_panel(tables, DEFAULT)) == rows_of(build_panel(t, DEFAULT))
    assert rows_of(quarantine) == rows_of(R.quarantined_lines(R.report_lines(t.report_files, t.global_reports, t.us_reports)))
    for df in (build_panel(tables, DEFAULT), quarantine):
        assert all(str(tmp_path) in f for f in df.inputFiles())


def test_lines_are_stored_without_sorting_them(spark, data_dir, tmp_path):
    # Spark sorts the rows of each task before it writes them to folders by value.
    sorted_lines(FeedTables.load(spark, data_dir), DEFAULT, str(tmp_path / "lines"))
    assert not list(tmp_path.rglob("valid=*"))


def test_code_that_reads_lines_is_short_enough_to_be_compiled(spark, data_dir, capsys):
    # The JVM interprets methods of more than 8000 bytes, which is many times slower.
    t = FeedTables.load(spark, data_dir)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        build_panel(t, DEFAULT).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_only_lines_with_unreadable_counts_are_split_into_their_fields(spark, data_dir):
    t = FeedTables.load(spark, data_dir)
    plan = _plan(R.quarantined_lines(t.global_reports))
    assert "try_cast" in plan[plan.index("Generate explode"):]
