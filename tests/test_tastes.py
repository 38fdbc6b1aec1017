"""Test that a fitting pass avoids shuffling purchases and results are independent of partitioning."""

import pytest

from mostrador.models import tastes
from mostrador.session import stage, stage_measured
from tests.compare import sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def purchases(spark):
    """Generate synthetic purchases where each buyer prefers one of four groups of ten products."""
    pairs_df = spark.range(4000 * 40).selectExpr(
        "id div 40 AS idcliente", "id % 40 AS idcatalogo"
    )
    purchase_pct = "if(idcliente % 4 = idcatalogo % 4, 80, 10)"
    return stage(
        pairs_df.filter(f"pmod(hash(idcliente, idcatalogo), 100) < {purchase_pct}")
    )


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    rows_written = (
        plan.longMetric("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    children = plan.children()
    return rows_written + sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )


@pytest.mark.parametrize("hot", [[], [3, 7]])
def test_fit_pass_does_not_shuffle_purchases(purchases, monkeypatch, hot):
    shuffled_row_counts = []

    def count_and_stage(df, **metrics):
        df.collect()
        shuffled_row_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return stage_measured(df, **metrics)

    monkeypatch.setattr(tastes, "stage_measured", count_and_stage)
    monkeypatch.setattr(tastes, "hot_keys", lambda *_: hot)
    with pytest.raises(tastes.ConvergenceError):
        tastes.fit_buyer_tastes(purchases, max_passes=1)
    assert 0 < shuffled_row_counts[-1] < purchases.count() / 2


def test_tastes_are_independent_of_block_size_and_hot_keys(purchases, monkeypatch):
    baseline_df = tastes.fit_buyer_tastes(purchases)
    assert sorted_tuples(baseline_df.drop("taste")) == sorted_tuples(
        purchases.groupBy("idcliente").count()
    )

    monkeypatch.setattr(tastes, "BLOCK_PURCHASES", 4000)
    monkeypatch.setattr(tastes, "hot_keys", lambda *_: list(range(50)))
    assert sorted_tuples(tastes.fit_buyer_tastes(purchases)) == sorted_tuples(
        baseline_df
    )
