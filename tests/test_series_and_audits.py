import pytest

from cumulus import jobs
from cumulus.plans import series_sql as S
from tests.conftest import assert_same

CASES = [
    ("previous_snapshot", S.PREVIOUS_SNAPSHOT_SQL),
    ("first_observations", S.FIRST_OBSERVATIONS_SQL),
    ("latest_status", S.LATEST_STATUS_SQL),
    ("gap_filled_daily", S.GAP_FILLED_DAILY_SQL),
    ("reporting_coverage", S.REPORTING_COVERAGE_SQL),
    ("state_rank_history", S.STATE_RANK_HISTORY_SQL),
    ("doubling_time", S.DOUBLING_TIME_SQL),
    ("growth_rate_14d", S.GROWTH_RATE_14D_SQL),
    ("series_restart_jumps", S.SERIES_RESTART_JUMPS_SQL),
    ("country_level_daily", S.COUNTRY_LEVEL_DAILY_SQL),
    ("negative_revisions", S.NEGATIVE_REVISIONS_SQL),
    ("revision_summary_by_state", S.REVISION_SUMMARY_BY_STATE_SQL),
    ("rolling_7day_average", S.ROLLING_7DAY_AVERAGE_SQL),
    ("weekly_state_totals", S.WEEKLY_STATE_TOTALS_SQL),
    ("weekly_country_totals", S.WEEKLY_COUNTRY_TOTALS_SQL),
    ("peak_day_per_state", S.PEAK_DAY_PER_STATE_SQL),
    ("stale_series", S.STALE_SERIES_SQL),
    ("county_daily_increments", S.COUNTY_DAILY_INCREMENTS_SQL),
    ("county_hotspots", S.COUNTY_HOTSPOTS_SQL),
    ("alias_audit", S.ALIAS_AUDIT_SQL),
    ("count_token_validation", S.COUNT_TOKEN_VALIDATION_SQL),
    ("duplicate_row_stats", S.DUPLICATE_ROW_STATS_SQL),
    ("name_variants", S.NAME_VARIANTS_SQL),
    ("attribute_coverage", S.ATTRIBUTE_COVERAGE_SQL),
    ("state_name_collisions", S.STATE_NAME_COLLISIONS_SQL),
    ("attribute_validation", S.ATTRIBUTE_VALIDATION_SQL),
    ("feed_reconciliation", S.FEED_RECONCILIATION_SQL),
    ("last_update_normalized", S.LAST_UPDATE_NORMALIZED_SQL),
    ("stale_unit_rows", S.STALE_UNIT_ROWS_SQL),
    ("report_file_dates", S.REPORT_FILE_DATES_SQL),
    ("layout_check", S.LAYOUT_CHECK_SQL),
    ("layout_drift_summary", S.LAYOUT_DRIFT_SUMMARY_SQL),
    ("missing_report_dates", S.MISSING_REPORT_DATES_SQL),
    ("late_file_report", S.LATE_FILE_REPORT_SQL),
    ("feed_landing_delay", S.FEED_LANDING_DELAY_SQL),
    ("active_cases", S.ACTIVE_CASES_SQL),
    ("state_share_of_country", S.STATE_SHARE_OF_COUNTRY_SQL),
    ("suspect_days", S.SUSPECT_DAYS_SQL),
    ("county_dropout_repair", S.COUNTY_DROPOUT_REPAIR_SQL),
    ("incidence_by_county_size", S.INCIDENCE_BY_COUNTY_SIZE_SQL),
    ("scan_attributes", S.SCAN_ATTRIBUTES_SQL),
    ("panel_key_check", S.PANEL_KEY_CHECK_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, sql)
