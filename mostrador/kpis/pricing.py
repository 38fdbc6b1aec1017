"""Pricing KPIs, limited to line items with a product, positive units and a non-null amount."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions.dates import in_years, month_start
from mostrador.functions.measures import growth_rate, money_sum, safe_divide
from mostrador.functions.nulls import all_not_null
from mostrador.operators.joins import lookup
from mostrador.operators.selection import last_per_key
from mostrador.plans.lines import is_purchase_line, with_product
from mostrador.plans.sale_lines import dated_lines
from mostrador.session import stage
from mostrador.settings import ACTIVE_YEARS
from mostrador.sources.schemas import STAGING_LINES
from mostrador.sources.tables import SourceTables

DEAL_COLUMNS = {"promotion": "idpromocion", "offer": "idoferta"}


def growth_price_volume(
    spark: SparkSession,
    source: str,
    year_a: int = ACTIVE_YEARS[0],
    year_b: int = ACTIVE_YEARS[1],
) -> DataFrame:
    """Decompose each category's revenue change into volume, price, and products gained or lost.

    For a product sold in both years, the volume effect is the change in units times the first
    year's average price, and the price effect is the remaining revenue change. The four effects
    sum to `amount_b - amount_a`, with `lost` subtracted.
    """
    tables = SourceTables(spark, source)
    lines = dated_lines(tables, _is_priced(), in_years("fecha_venta", [year_a, year_b]))
    product_totals = lines.groupBy("idcatalogo").agg(
        *(
            F.sum(F.when(F.year("fecha_venta") == year, F.col(column))).alias(
                f"{name}_{suffix}"
            )
            for suffix, year in (("a", year_a), ("b", year_b))
            for name, column in (("amount", "importe"), ("units", "cantidad"))
        )
    )
    volume_effect = safe_divide(F.expr("(units_b - units_a) * amount_a"), "units_a")
    price_effect = safe_divide(
        F.expr("amount_b * units_a - units_b * amount_a"), "units_a"
    )
    return (
        with_product(product_totals, tables)
        .groupBy("division")
        .agg(
            money_sum("amount_a").alias("amount_a"),
            money_sum("amount_b").alias("amount_b"),
            F.zeroifnull(F.sum(volume_effect)).alias("volume_effect"),
            F.zeroifnull(F.sum(price_effect)).alias("price_effect"),
            money_sum("amount_b", where=F.isnull("amount_a")).alias("gained"),
            money_sum("amount_a", where=F.isnull("amount_b")).alias("lost"),
        )
    )


def promotion_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compute sales volume, order count and price ratio for each promotion and offer.

    A product's regular price is its average over line items without a deal. For products that
    have one, `price_ratio` is the amount charged under the deal divided by their `regular_value`.
    A line item with both a promotion and an offer counts towards both.
    """
    tables = SourceTables(spark, source)
    lines = tables[STAGING_LINES].filter(_is_priced())
    hot_product_keys = tables.hot_keys(STAGING_LINES, "idcatalogo")
    regular_prices = (
        lines.filter(~_has_deal())
        .groupBy("idcatalogo")
        .agg(safe_divide(F.sum("importe"), F.sum("cantidad")).alias("regular_price"))
    )
    deal_lines = lines.filter(_has_deal()).unpivot(
        ["idventa_menudeo", "idcatalogo", "cantidad", "importe"],
        [F.col(column).alias(kind) for kind, column in DEAL_COLUMNS.items()],
        "deal_kind",
        "deal_id",
    )
    regular_value = F.sum(F.col("cantidad") * F.col("regular_price"))
    comparable_amount = money_sum("importe", where=all_not_null("regular_price"))
    return (
        lookup(
            deal_lines.filter(all_not_null("deal_id")),
            stage(regular_prices),
            "idcatalogo",
            hot=hot_product_keys,
        )
        .groupBy("deal_kind", "deal_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("cantidad").alias("units"),
            money_sum("importe").alias("amount"),
            F.count_distinct("idventa_menudeo").alias("retail_orders"),
            regular_value.alias("regular_value"),
            safe_divide(comparable_amount, regular_value).alias("price_ratio"),
        )
    )


def product_price_history(spark: SparkSession, source: str) -> DataFrame:
    """Infer each product's public list prices and their validity ranges from line items.

    The catalogue has no prices. A month's list price is the most frequent unit price on line items
    without a deal, with ties going to the higher price. It is valid until a later month's differs.
    """
    at_list_price = _is_priced() & ~_has_deal() & (F.col("precio_unitario") > 0)
    price_counts = (
        dated_lines(SourceTables(spark, source), at_list_price)
        .groupBy(
            "idcatalogo",
            month_start("fecha_venta"),
            F.col("precio_unitario").alias("price"),
        )
        .count()
    )
    monthly_window = Window.partitionBy("idcatalogo").orderBy("month_start")
    return (
        last_per_key(price_counts, ["idcatalogo", "month_start"], ["count", "price"])
        .withColumn("previous", F.lag("price").over(monthly_window))
        .filter(~F.col("price").eqNullSafe(F.col("previous")))
        .select(
            "idcatalogo",
            F.col("month_start").alias("valid_from"),
            F.date_sub(F.lead("month_start").over(monthly_window), 1).alias("valid_to"),
            F.col("price").alias("list_price"),
            growth_rate("price", "previous").alias("price_change"),
        )
    )


def _has_deal() -> Column:
    return F.coalesce(*DEAL_COLUMNS.values()).isNotNull()


def _is_priced() -> Column:
    return is_purchase_line() & all_not_null("importe")
