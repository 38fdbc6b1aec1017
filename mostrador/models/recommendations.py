"""Product recommendations for retail buyers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions.dates import is_before
from mostrador.functions.measures import safe_divide
from mostrador.functions.nulls import all_not_null
from mostrador.models.tastes import MAX_ITERATIONS, NUM_LATENT_CLASSES, fit_buyer_tastes
from mostrador.operators.joins import skewed_lookup
from mostrador.operators.ordering import add_running_totals
from mostrador.plans.lines import is_purchase_line, join_staging_lines, sub_sales
from mostrador.session import stage
from mostrador.settings import HOLDOUT_START
from mostrador.sources.tables import SourceTables

# Weight of a product's overall buyer count in its score, relative to its in-class buyer count.
POPULARITY_WEIGHT = 0.02


def product_recommendations(
    spark: SparkSession,
    source: str,
    holdout_start: date = HOLDOUT_START,
    top: int = 5,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Recommend the top unpurchased products from each retail buyer's latent class (`taste`).

    Only orders before `holdout_start` are used, leaving later ones for evaluation. `score` is the
    product's share of the class's purchases. Each class ranks all products, but a buyer with n
    purchased products needs only the first n + `top` as candidates.
    Raises `ConvergenceError` if the model does not converge within `max_passes` iterations.
    """
    tables = SourceTables(spark, source)
    orders = sub_sales(tables).filter(
        is_before("fecha_pedido", holdout_start) & all_not_null("id_salon")
    )
    lines = join_staging_lines(orders, tables, is_purchase_line())
    purchases = stage(
        lines.selectExpr("id_salon AS idcliente", "idcatalogo").distinct()
    )
    buyer_classes = fit_buyer_tastes(purchases, max_passes)
    rankings = stage(
        _rank_products(
            skewed_lookup(purchases, buyer_classes, "idcliente", how="inner")
        )
    )

    candidate_rank = F.explode(F.sequence(F.lit(1), F.col("purchases") + top)).alias(
        "place"
    )
    candidates = buyer_classes.select("idcliente", "taste", candidate_rank)
    rank_window = Window.partitionBy("idcliente").orderBy("place")
    return (
        skewed_lookup(candidates, rankings, "place", "taste", how="inner")
        .join(purchases, ["idcliente", "idcatalogo"], "left_anti")
        .withColumn("rec_rank", F.row_number().over(rank_window))
        .filter(F.col("rec_rank") <= top)
        .select("idcliente", "rec_rank", "idcatalogo", "score")
    )


def _rank_products(purchases: DataFrame) -> DataFrame:
    """Compute the rank (`place`) and `score` of every product in each latent class (`taste`)."""
    class_counts = F.array(
        *(
            F.expr(f"count_if(taste = {class_id})")
            for class_id in range(NUM_LATENT_CLASSES)
        )
    )
    raw_scores = (
        purchases.groupBy("idcatalogo")
        .agg(F.count("*").alias("all_buyers"), class_counts.alias("by_taste"))
        .select(
            "idcatalogo",
            "all_buyers",
            F.posexplode("by_taste").alias("taste", "buyers"),
        )
        .selectExpr(
            "taste",
            "idcatalogo",
            f"buyers + {POPULARITY_WEIGHT} * all_buyers AS standing",
        )
    )
    ranked = add_running_totals(
        raw_scores,
        "taste",
        [F.desc("standing"), F.col("idcatalogo")],
        {"products": F.lit(1), "standing": F.col("standing")},
    )
    return ranked.select(
        "taste",
        F.col("running_products").alias("place"),
        "idcatalogo",
        safe_divide("standing", "total_standing").alias("score"),
    )
