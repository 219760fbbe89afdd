import pytest

from skein.plans import web
from skein.plans.sql import load
from tests.oracle import assert_same_rows, duck_connection

JOBS = [
    "url_top_per_host",
    "url_top_for_hosts",
    "access_log_by_host_folders",
    "access_log_page",
    "access_log_page_numbers",
    "access_time_range_filter",
    "access_totals",
    "status_group_stats",
    "bytes_histogram",
    "bytes_numeric_features",
    "distinct_hosts",
    "host_extended_stats",
    "host_bytes_time_correlation",
    "ip_to_number",
    "ip_province_hits",
    "province_daily_traffic",
    "slowest_requests",
    "request_hourly_histogram",
    "request_time_percentiles",
    "request_time_moving_average",
]


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


ADDED = ["status_hourly_requests", "access_log_sql_report"]


@pytest.mark.parametrize("name", ADDED)
def test_added_jobs_match_reference_sql(spark, sf001, duck, name):
    assert assert_same_rows(getattr(web, name)(spark, sf001), duck, load(name)) > 0


def test_status_forecast_matches_direct_computation(spark, sf001):
    from tests.test_sequential import holt_winters

    grid = {}
    for r in web.status_hourly_requests(spark, sf001).collect():
        grid.setdefault(r.status, []).append((r.hour_start, r.requests))
    got = {(r.status, r.hour_start): r.forecast for r in web.status_request_forecast(spark, sf001).collect()}
    for status, series in grid.items():
        series.sort()
        values = [v + 1e-10 for _, v in series]
        for i, (h, _) in enumerate(series):
            expect = holt_winters(values[max(0, i - 30):i])
            g = got[(status, h)]
            assert (expect is None and g is None) or abs(g - expect) <= 1e-6 * max(1.0, abs(expect))
