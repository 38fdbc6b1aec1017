"""Customer repurchase propensity model."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.plans.sales import customer_sales
from mostrador.session import stage_measured
from mostrador.settings import HOLDOUT_START
from mostrador.sources.tables import SourceTables

# Assumed gap between orders for a customer with only one order.
TYPICAL_GAP_DAYS = 30


def repurchase_model(
    spark: SparkSession,
    source: str,
    holdout_start: date = HOLDOUT_START,
    horizon_days: int = 184,
    training_periods: int | None = None,
) -> DataFrame:
    """Estimate each customer's repurchase probability in the `horizon_days` from `holdout_start`.

    A logistic regression is trained on earlier periods of the same length. Features are computed
    as of each period's start, and the label is whether the customer bought during it. By default
    every period since the customer's first sale is used; `training_periods` keeps only the latest
    N. The output column `repurchased` is the actual holdout outcome, included for evaluation and
    never used in training.
    """
    sales = customer_sales(SourceTables(spark, source))
    snapshots = _build_customer_snapshots(
        sales, holdout_start, horizon_days, training_periods
    )
    is_training = F.col("periods_back") > 0
    snapshots, counts = stage_measured(
        snapshots,
        examples=F.count_if(is_training),
        positives=F.count_if(is_training & F.col("repurchased")),
    )
    probability = _fit_repurchase_probability(snapshots.filter(is_training), **counts)
    return snapshots.filter(~is_training).select(
        "idcliente", "recency_days", "repurchased", probability.alias("probability")
    )


def _build_customer_snapshots(
    sales: DataFrame, cutoff: date, horizon_days: int, max_periods: int | None
) -> DataFrame:
    """Build customer snapshots as of `cutoff` (period 0) and the start of each training period."""
    age_days = F.datediff(F.lit(cutoff), F.to_date("fecha_venta"))
    active_periods = (
        sales.groupBy(
            "idcliente", F.ceil(age_days / horizon_days).cast("int").alias("period")
        )
        .agg(
            F.count("*").alias("bought"),
            F.min(age_days).alias("newest"),
            F.max(age_days).alias("oldest"),
        )
        .filter("period >= 0")
    )
    # Forward-fill each active period into later snapshots, up to and including the next active one.
    history_window = Window.partitionBy("idcliente").orderBy(F.desc("period"))
    history = active_periods.withColumns(
        {
            "orders": F.sum("bought").over(history_window),
            "oldest": F.max("oldest").over(history_window),
            "next": F.lead("period").over(history_window),
        }
    ).filter("period > 0")
    period = F.col("period")
    periods_back = F.col("periods_back")
    snapshot_periods = F.explode(F.sequence(F.coalesce("next", F.lit(0)), period - 1))
    snapshots = history.withColumn("periods_back", snapshot_periods).select(
        "idcliente",
        periods_back,
        "orders",
        F.when(periods_back == period - 1, F.col("bought"))
        .otherwise(0)
        .alias("recent_orders"),
        (F.col("newest") - horizon_days * periods_back).alias("recency_days"),
        (F.col("oldest") - horizon_days * periods_back).alias("tenure_days"),
        periods_back.eqNullSafe(F.col("next")).alias("repurchased"),
    )
    return (
        snapshots
        if max_periods is None
        else snapshots.filter(periods_back <= max_periods)
    )


def _build_features() -> list[Column]:
    mean_gap_days = (
        F.col("tenure_days") - F.col("recency_days") + TYPICAL_GAP_DAYS
    ) / F.col("orders")
    return [
        F.sqrt("recency_days"),
        F.log1p("orders"),
        F.log1p("recent_orders"),
        F.log1p(F.col("recency_days") / mean_gap_days),
    ]


def _fit_repurchase_probability(
    training_df: DataFrame, examples: int, positives: int
) -> Column:
    if positives in (0, examples):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return F.lit((positives + 1) / (examples + 2))
    labelled_df = training_df.select(
        array_to_vector(F.array(*_build_features())).alias("features"),
        F.col("repurchased").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1 / examples, tol=1e-5).fit(labelled_df)
    # Round for determinism: the low bits of the coefficients depend on task completion order.
    weights = [round(float(weight), 4) for weight in model.coefficients]
    terms = (
        weight * feature
        for weight, feature in zip(weights, _build_features(), strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, round(model.intercept, 4))))
