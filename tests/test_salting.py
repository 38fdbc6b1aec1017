"""Tests that hot keys are detected and salted across tasks without changing any results."""

import pytest

from mostrador.jobs import JOBS
from mostrador.operators.joins import lookup
from mostrador.operators.salting import hot_keys
from mostrador.sinks.published import publish
from mostrador.sources import tables
from mostrador.sources.schemas import SUB_SALES
from tests.compare import assert_matches_statement, largest_task_share, sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return rows where a third share one key, a sixth have a null key and the rest are unique."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id END AS key"
    return spark.range(360_000, numPartitions=24).selectExpr(key_expr)


def test_detects_only_hot_keys(rows):
    assert set(hot_keys(rows, "key")) == {7, None}
    assert not hot_keys(rows.limit(1000), "key")
    assert not hot_keys(rows.limit(0), "key")


def test_source_table_is_sampled_regardless_of_file_size(spark, rows, target):
    null_exprs = [
        "bigint(NULL) id",
        "bigint(NULL) idcliente_full",
        "to_timestamp_ntz(NULL) fecha_venta",
    ]
    publish(rows.selectExpr("key AS idventa", *null_exprs), target, SUB_SALES)
    assert set(tables.SourceTables(spark, target).hot_keys(SUB_SALES, "idventa")) == {
        7,
        None,
    }


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salting_reduces_skew_without_changing_results(spark, configure, rows, how):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    lookup_df = spark.range(7, 300_000).selectExpr("id AS key", "-id AS value")
    unsalted_df, salted_df = (
        lookup(rows, lookup_df, "key", how=how, hot=keys) for keys in ([], [7, None])
    )
    assert largest_task_share(unsalted_df) > 1 / 3
    assert largest_task_share(salted_df) < 0.15
    assert sorted_tuples(salted_df) == sorted_tuples(unsalted_df)


@pytest.mark.parametrize(
    "job",
    [
        "retail_detail_refresh",
        "retail_detail_backfill",
        "line_validation",
        "first_purchase_legacy_rule",
        "kpi_new_returning",
        "kpi_online_top_products",
        "promotion_performance",
        "dashboard_coverage_audit",
        "stream_channel_daily",
    ],
)
def test_jobs_with_salted_keys_match_reference_sql(spark, awkward, monkeypatch, job):
    monkeypatch.setattr(
        tables.SourceTables, "hot_keys", lambda *_: [None, 2**63 - 1, *range(20)]
    )
    assert_matches_statement(JOBS[job](spark, awkward), awkward, job)
