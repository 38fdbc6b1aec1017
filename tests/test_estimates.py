"""Test that approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest

from mostrador.estimates.distinct import (
    approx_orders_and_buyers,
    approx_rolling_buyers,
    buyers_between,
)
from mostrador.estimates.distribution import (
    approx_best_sellers,
    approx_ticket_quantiles,
)
from tests.compare import run_sql, sorted_tuples
from tests.made_up import write_source


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def source(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_order_and_buyer_estimates_at_every_rollup_level(spark, source):
    exact_sql = """
        SELECT
            2 - bit_count(grouping(month_start, division)), month_start, division,
            count(*), count(DISTINCT idventa), count(DISTINCT id_salon)
        FROM sale_lines
        GROUP BY ROLLUP (month_start, division)
        HAVING count(*) > 0
    """
    rows = sorted_tuples(run_sql(source, exact_sql))
    expected = [
        (*exact_values, approx_count(orders), approx_count(buyers))
        for *exact_values, orders, buyers in rows
    ]
    assert sorted_tuples(approx_orders_and_buyers(spark, source)) == expected


def test_buyer_estimates_for_rolling_windows_and_custom_range(spark, source, target):
    daily_buyers_sql = """
        SELECT fecha_venta::DATE, list(idcliente_full)
        FROM ventas_menudeo
        WHERE fecha_venta IS NOT NULL AND idcliente_full IS NOT NULL
        GROUP BY 1
    """
    buyers_by_day = dict(sorted_tuples(run_sql(source, daily_buyers_sql)))

    def count_buyers(end_date: date, window_days: int):
        days = (end_date - timedelta(offset) for offset in range(window_days))
        return approx_count(
            len(set().union(*(buyers_by_day.get(day, ()) for day in days)))
        )

    ordinals = (
        range(min(buyers_by_day).toordinal(), max(buyers_by_day).toordinal() + 1)
        if buyers_by_day
        else ()
    )
    expected = [
        (
            day,
            len(buyers_by_day.get(day, ())),
            count_buyers(day, 28),
            count_buyers(day, 365),
        )
        for day in map(date.fromordinal, ordinals)
    ]
    assert sorted_tuples(approx_rolling_buyers(spark, source, target)) == expected
    first_quarter_df = buyers_between(
        spark, target, date(2025, 1, 1), date(2025, 3, 31)
    )
    assert sorted_tuples(first_quarter_df) == [(count_buyers(date(2025, 3, 31), 90),)]


def test_ticket_quantiles_are_observed_totals_within_rank_error(spark, source):
    tickets_sql = """
        SELECT sale_year, channel, count(*), list(total ORDER BY total)
        FROM channel_sales
        WHERE total IS NOT NULL
        GROUP BY 1, 2
    """
    estimates = sorted_tuples(approx_ticket_quantiles(spark, source))
    for row, (*group, totals) in zip(
        estimates, sorted_tuples(run_sql(source, tickets_sql)), strict=True
    ):
        assert list(row[:3]) == group
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in totals
            assert bisect_left(totals, estimate) <= (quantile + 0.005) * len(totals)
            assert bisect_right(totals, estimate) >= (quantile - 0.005) * len(totals)


def assert_best_sellers_within_bounds(spark, source):
    counts_sql = "SELECT idcatalogo, count(idcatalogo) FROM detalle_venta_menudeo_temp GROUP BY 1"
    counts = dict(sorted_tuples(run_sql(source, counts_sql)))
    total = sum(counts.values())
    reported = sorted_tuples(approx_best_sellers(spark, source))
    for product, estimate, total_lines in reported:
        assert counts[product] >= 0.004 * total
        assert abs(estimate - counts[product]) <= 0.001 * total
        assert total_lines == total
    unreported = counts.keys() - {product for product, *_ in reported}
    assert all(counts[product] < 0.005 * total for product in unreported)


def test_best_sellers(spark, as_if_large, source):
    assert_best_sellers_within_bounds(spark, source)


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    products = [-1] * 500 + [-2] * 399 + list(range(98_601)) + [-3] * 500
    lines = [{"id": 1, "idcatalogo": product} for product in products]
    source = write_source(tmp_path, detalle_venta_menudeo_temp=lines)
    assert_best_sellers_within_bounds(spark, source)


def test_sketch_capacity_increases_for_small_min_share(spark, tmp_path):
    products = [-1] * 6 + list(range(49_990)) + [-2] * 4
    lines = [{"id": 1, "idcatalogo": product} for product in products]
    source = write_source(tmp_path, detalle_venta_menudeo_temp=lines)
    assert sorted_tuples(approx_best_sellers(spark, source, min_share=0.0001)) == [
        (-1, 6, 50_000)
    ]
