import pytest
from conftest import assert_same_rows, duck

from bizlens.plans import indicators, outbreak


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (outbreak.outbreak_daily_indicators, outbreak.OUTBREAK_DAILY_INDICATORS_SQL),
        (outbreak.outbreak_hierarchy_totals, outbreak.OUTBREAK_HIERARCHY_TOTALS_SQL),
        (outbreak.outbreak_reconciliation, outbreak.OUTBREAK_RECONCILIATION_SQL),
        (indicators.indicator_profile_preparation, indicators.PREPARED_SQL),
        (indicators.indicator_comparator_flags, indicators.COMPARATOR_FLAGS_SQL),
        (indicators.indicator_spine_scores, indicators.SPINE_SCORES_SQL),
    ],
)
def test_reports_match_reference(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql))


def test_daily_totals_check_passes_and_writes(spark, mid_dir, tmp_path):
    first = outbreak.outbreak_daily_indicators(spark, mid_dir, str(tmp_path / "daily")).count()
    assert first > 0
    # A refresh overwrites the table in place.
    again = outbreak.outbreak_daily_indicators(spark, mid_dir, str(tmp_path / "daily")).count()
    assert again == first
