import pytest

from cumulus import jobs
from cumulus.plans import panel_sql as S
from tests.conftest import assert_same

CASES = [
    ("scan_global_reports", S.SCAN_GLOBAL_REPORTS_SQL),
    ("scan_us_reports", S.SCAN_US_REPORTS_SQL),
    ("global_feed_states", S.GLOBAL_FEED_STATES_SQL),
    ("us_early_states", S.US_EARLY_STATES_SQL),
    ("us_feed_states", S.US_FEED_STATES_SQL),
    ("splice_sources", S.SPLICE_SOURCES_SQL),
    ("build_panel", S.BUILD_PANEL_SQL),
    ("daily_with_cumulative", S.DAILY_WITH_CUMULATIVE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, sql)
