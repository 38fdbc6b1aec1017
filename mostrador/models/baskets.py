"""Market basket analysis. A basket is the set of products bought in one sub-sale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.measures import safe_divide
from mostrador.functions.nulls import all_not_null
from mostrador.operators.itemsets import Baskets
from mostrador.plans.lines import is_purchase_line
from mostrador.sources.schemas import STAGING_LINES
from mostrador.sources.tables import SourceTables


def basket_pairs(spark: SparkSession, source: str, min_baskets: int = 5) -> DataFrame:
    """Find product pairs that are frequently bought together, with confidence and lift.

    Confidence is the fraction of one product's baskets that also contain the other. A lift above 1
    means that the two co-occur more often than expected if they were independent.
    """
    baskets = Baskets(_load_basket_items(spark, source), min_baskets)
    confidence = safe_divide("baskets", "baskets_a")
    return (
        baskets.frequent_pairs()
        .withColumnsRenamed({"a": "product_a", "b": "product_b"})
        .withColumns(
            {
                "confidence_a_to_b": confidence,
                "confidence_b_to_a": safe_divide("baskets", "baskets_b"),
                "lift": safe_divide(confidence * baskets.count, "baskets_b"),
            }
        )
    )


def frequent_product_sets(
    spark: SparkSession, source: str, min_baskets: int = 5, min_support: float = 0.0005
) -> DataFrame:
    """Find all frequent itemsets of two or more products, to suggest bundles."""
    baskets = Baskets(_load_basket_items(spark, source), min_baskets, min_support)
    return baskets.frequent_sets().select(
        F.col("items").alias("products"),
        F.size("items").alias("set_size"),
        "baskets",
        safe_divide("baskets", F.lit(baskets.count)).alias("support"),
    )


def _load_basket_items(spark: SparkSession, source: str) -> DataFrame:
    lines = SourceTables(spark, source)[STAGING_LINES].filter(
        is_purchase_line() & all_not_null("idventa_menudeo")
    )
    return lines.selectExpr("idventa_menudeo AS basket", "idcatalogo AS item")
