"""Tests that approximate aggregates stay within their stated error bounds."""

import math

import pytest

from shipgauge.operators import lead_statistics
from shipgauge.plans.frequency import approx_deployment_reach
from shipgauge.plans.lead_time import approx_lead_time_percentiles
from shipgauge.plans.terms_sql import LEAD_MINUTES, SAME_COMMIT
from tests.comparing import connect

EXACT_REACH_SQL = """
SELECT date, count(*), count(DISTINCT repository), count(DISTINCT commit_sha),
    count(DISTINCT creator)
FROM (SELECT DISTINCT CAST(created_at AS DATE) AS date FROM deployments)
JOIN deployments ON CAST(created_at AS DATE) BETWEEN date - 29 AND date
GROUP BY date
ORDER BY date
"""

SORTED_LEAD_TIMES_SQL = f"""
SELECT CAST(date_trunc('month', d.created_at) AS DATE), environment, list_sort(list({LEAD_MINUTES}))
FROM pull_requests p JOIN deployments d ON {SAME_COMMIT}
GROUP BY 1, 2
ORDER BY 1, 2
"""


@pytest.fixture(params=["large_sample_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def beside(approx_df, sql, data_dir):
    with connect(data_dir) as connection:
        return zip(
            sorted(approx_df.collect()), connection.sql(sql).fetchall(), strict=True
        )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    for actual, exact in beside(
        approx_deployment_reach(spark, data_dir), EXACT_REACH_SQL, data_dir
    ):
        assert actual[:2] == exact[:2]
        assert actual[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    check_percentiles(spark, data_dir)


def test_percentiles_with_skewed_commit_keys(spark, awkward_data, monkeypatch):
    monkeypatch.setattr(lead_statistics, "_MAX_JOINED_CHANGES", 2)
    check_percentiles(spark, awkward_data)


def check_percentiles(spark, data_dir):
    approx_df = approx_lead_time_percentiles(spark, data_dir)
    for actual, (month, environment, minutes) in beside(
        approx_df, SORTED_LEAD_TIMES_SQL, data_dir
    ):
        count = len(minutes)
        assert actual[:3] == (month, environment, count)
        assert list(actual[3:]) == sorted(actual[3:])
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[3:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert minutes[min_rank - 1] <= estimate <= minutes[max_rank - 1]
