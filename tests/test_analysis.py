import pytest

from cumulus import jobs
from cumulus.plans import analysis_sql as S
from tests.conftest import assert_same

CASES = [
    ("state_profile", S.STATE_PROFILE_SQL),
    ("state_totals_by_country", S.STATE_TOTALS_BY_COUNTRY_SQL),
    ("country_series", S.COUNTRY_SERIES_SQL),
    ("deaths_by_country", S.DEATHS_BY_COUNTRY_SQL),
    ("urban_rural_split", S.URBAN_RURAL_SPLIT_SQL),
    ("per_capita_rates", S.PER_CAPITA_RATES_SQL),
    ("top_states_by_confirmed", S.TOP_STATES_BY_CONFIRMED_SQL),
    ("correlation_cells", S.CORRELATION_CELLS_SQL),
    ("correlation_by_country", S.CORRELATION_BY_COUNTRY_SQL),
    ("adjacent_difference", S.ADJACENT_DIFFERENCE_SQL),
    ("difference_histogram", S.DIFFERENCE_HISTOGRAM_SQL),
    ("value_histogram", S.VALUE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, sql)
