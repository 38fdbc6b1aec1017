"""Test the models for holdout performance against simple baselines, data leakage and determinism."""

import shutil
from collections import Counter
from datetime import date, datetime, time
from itertools import islice
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from mostrador.models.clusters import RFM_FEATURES, customer_behaviour_clusters
from mostrador.models.forecast import weekly_sales_forecast
from mostrador.models.recommendations import product_recommendations
from mostrador.models.repurchase import repurchase_model
from mostrador.models.tastes import ConvergenceError
from mostrador.settings import FORECAST_START, HOLDOUT_START
from mostrador.sources.schemas import SALES, SCHEMAS, SUB_SALES
from tests.brute_force import group_by_key
from tests.compare import STATEMENTS, assert_same_rows, run_sql, sorted_tuples
from tests.made_up import write_source

WEEKLY_SALES_SQL = """
    SELECT
        channel,
        DATE '2026-10-05' + 7 * week_no::INT AS week_start,
        coalesce(sum(total) FILTER (sale_day - week_start BETWEEN 0 AND 6), 0)::DECIMAL(28, 2)
            AS actual,
        coalesce(sum(total) FILTER (sale_day BETWEEN '2026-07-06' AND '2026-10-04'), 0) / 13
            AS baseline
    FROM channel_sales, range(13) weeks(week_no)
    GROUP BY channel, week_no
    HAVING min(sale_day) < '2026-10-05'
"""
REPURCHASES_SQL = """
    SELECT
        idcliente_full AS idcliente,
        (DATE '2026-07-01' - max(sale_day) FILTER (sale_day < '2026-07-01'))::INT AS recency_days,
        bool_or(sale_day BETWEEN '2026-07-01' AND '2026-12-31') AS repurchased
    FROM dated_sales
    WHERE idcliente_full IS NOT NULL
    GROUP BY 1
    HAVING recency_days IS NOT NULL
"""
PURCHASES_SQL = """
    SELECT m.idcliente_full, b.product
    FROM basket_items b JOIN ventas_menudeo m ON m.id = b.basket
    WHERE m.idcliente_full IS NOT NULL AND m.fecha_venta {} '2026-07-01'
"""


def copy_source_before_cutoff(
    source: str, output_dir: Path, table: str, cutoff: date
) -> str:
    """Copy the source, filtering `table` to rows before `cutoff` and reversing their order."""
    for name in SCHEMAS.keys() - {table}:
        shutil.copyfile(f"{source}/{name}.parquet", output_dir / f"{name}.parquet")
    is_before_cutoff = pc.field("fecha_venta") < datetime.combine(cutoff, time())
    filtered_table = pq.read_table(f"{source}/{table}.parquet").filter(is_before_cutoff)
    pq.write_table(filtered_table[::-1], output_dir / f"{table}.parquet")
    return str(output_dir)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def test_forecast_rows(spark, any_source):
    forecast = weekly_sales_forecast(spark, any_source).toArrow()
    assert_same_rows(
        forecast.drop_columns("forecast"), run_sql(any_source, WEEKLY_SALES_SQL)
    )
    assert all(0 <= value < np.inf for value in forecast["forecast"].to_pylist())


@pytest.mark.parametrize(("size", "allowed"), [("sample", 1.25), ("large_sample", 0.9)])
def test_forecast_error_against_the_baseline(spark, request, tmp_path, size, allowed):
    source = request.getfixturevalue(size)
    forecast_df = weekly_sales_forecast(spark, source)
    forecast_pdf = forecast_df.toPandas().astype({"actual": float})
    errors = (
        forecast_pdf[["forecast", "baseline"]]
        .sub(forecast_pdf.actual, axis="index")
        .abs()
        .sum()
    )
    assert errors.forecast <= allowed * errors.baseline

    no_holdout_df = weekly_sales_forecast(
        spark, copy_source_before_cutoff(source, tmp_path, SALES, FORECAST_START)
    )
    assert sorted_tuples(no_holdout_df.drop("actual")) == sorted_tuples(
        forecast_df.drop("actual")
    )


def test_repurchase_rows(spark, any_source):
    scored = repurchase_model(spark, any_source).toArrow()
    assert_same_rows(
        scored.drop_columns("probability"), run_sql(any_source, REPURCHASES_SQL)
    )
    assert all(0 <= value <= 1 for value in scored["probability"].to_pylist())


@pytest.mark.parametrize("size", ["sample", "large_sample"])
def test_repurchase_auc_and_brier_score_against_baselines(
    spark, request, tmp_path, size
):
    source = request.getfixturevalue(size)
    scored_df = repurchase_model(spark, source)
    scored_pdf = scored_df.toPandas()
    recency_auc = area_under_roc(-scored_pdf.recency_days, scored_pdf.repurchased)
    assert (
        area_under_roc(scored_pdf.probability, scored_pdf.repurchased)
        >= recency_auc - 0.03
    )
    brier_score = ((scored_pdf.probability - scored_pdf.repurchased) ** 2).mean()
    assert brier_score <= 0.8 * scored_pdf.repurchased.var(ddof=0)

    no_holdout_df = repurchase_model(
        spark, copy_source_before_cutoff(source, tmp_path, SALES, HOLDOUT_START)
    )
    assert sorted_tuples(no_holdout_df.drop("repurchased")) == sorted_tuples(
        scored_df.drop("repurchased")
    )


def test_cluster_rows(spark, any_source):
    clustered = customer_behaviour_clusters(spark, any_source).toArrow()
    expected_rfm = run_sql(any_source, STATEMENTS["customer_rfm"]).select(
        ["idcliente", *RFM_FEATURES]
    )
    assert_same_rows(clustered.drop_columns("cluster_no"), expected_rfm)
    assert set(clustered["cluster_no"].to_pylist()) <= set(range(5))


@pytest.mark.parametrize("size", ["sample", "large_sample"])
def test_clusters_have_low_inertia_and_are_independent_of_partitioning(
    spark, request, configure, size
):
    source = request.getfixturevalue(size)
    clustered = customer_behaviour_clusters(spark, source).toArrow()
    clustered_pdf = clustered.to_pandas()
    log_features = np.log1p(
        clustered_pdf[list(RFM_FEATURES)].astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(
        clustered_pdf.cluster_no
    ).transform("mean")
    assert clustered_pdf.cluster_no.nunique() == 5
    assert (residuals**2).to_numpy().sum() <= 0.35 * (
        scaled_features**2
    ).to_numpy().sum()

    configure({"spark.sql.shuffle.partitions": "3"})
    assert sorted_tuples(customer_behaviour_clusters(spark, source)) == sorted_tuples(
        clustered
    )


def test_customers_with_identical_features_share_a_cluster(spark, tmp_path):
    sales = [
        {"id": key, "idcliente_full": key, "fecha_venta": "2026-01-01"}
        for key in range(7)
    ]
    clustered_df = customer_behaviour_clusters(
        spark, write_source(tmp_path, ventas=sales)
    )
    assert sorted_tuples(clustered_df.select("cluster_no")) == [(0,)] * 7


def test_recommends_up_to_five_unpurchased_products_per_buyer(spark, any_source):
    purchases_by_buyer = group_by_key(
        sorted_tuples(run_sql(any_source, PURCHASES_SQL.format("<")))
    )
    products = set().union(*purchases_by_buyer.values())
    rows = sorted_tuples(product_recommendations(spark, any_source))
    recs_by_buyer = group_by_key((buyer, tuple(rec)) for buyer, *rec in rows)
    assert len(rows) == sum(
        min(5, len(products - purchased)) for purchased in purchases_by_buyer.values()
    )
    for buyer, recs in recs_by_buyer.items():
        ranks, product_ids, scores = zip(*sorted(recs), strict=True)
        assert ranks == (1, 2, 3, 4, 5)[: len(set(product_ids))]
        assert (
            purchases_by_buyer[buyer]
            and set(product_ids) <= products - purchases_by_buyer[buyer]
        )
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )


def test_recommendations_do_not_train_on_holdout_orders(spark, sample, tmp_path):
    training_source = copy_source_before_cutoff(
        sample, tmp_path, SUB_SALES, HOLDOUT_START
    )
    no_holdout_df = product_recommendations(spark, training_source)
    assert sorted_tuples(no_holdout_df) == sorted_tuples(
        product_recommendations(spark, sample)
    )


@pytest.mark.parametrize("size", ["sample", "large_sample"])
def test_recommendations_outperform_popularity_baseline(spark, request, size):
    source = request.getfixturevalue(size)
    purchases_by_buyer = group_by_key(
        sorted_tuples(run_sql(source, PURCHASES_SQL.format("<")))
    )
    holdout_purchases = set(sorted_tuples(run_sql(source, PURCHASES_SQL.format(">="))))
    buyer_counts = Counter(
        product for purchased in purchases_by_buyer.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (buyer, product)
        for buyer, purchased in purchases_by_buyer.items()
        for product in islice(
            (product for product in popular_products if product not in purchased), 5
        )
    }
    recs = set(
        sorted_tuples(
            product_recommendations(spark, source).select("idcliente", "idcatalogo")
        )
    )
    assert len(recs & holdout_purchases) >= 1.1 * len(baseline & holdout_purchases)


def test_recommendations_raise_when_fit_does_not_converge(spark, awkward):
    with pytest.raises(ConvergenceError):
        product_recommendations(spark, awkward, max_passes=1)


def test_fewer_training_periods_change_only_the_probabilities(spark, sample):
    full_history_df, recent_df = (
        repurchase_model(spark, sample, training_periods=n) for n in (None, 1)
    )
    assert sorted_tuples(full_history_df.drop("probability")) == sorted_tuples(
        recent_df.drop("probability")
    )
    assert sorted_tuples(full_history_df) != sorted_tuples(recent_df)
