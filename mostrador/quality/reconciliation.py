"""Reconciliation checks between tables that record the same facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.measures import to_money, money_sum, zero_if_null
from mostrador.functions.nulls import all_not_null
from mostrador.plans.sales import all_sales, deduplicate_payments
from mostrador.sources.schemas import PAYMENTS, POSTED_LINES, STAGING_LINES
from mostrador.sources.tables import SourceTables


def line_tables_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """List the sub-sales whose staging and posted lines differ in product, quantity or amount.

    The retail detail reads staging lines and active sales read posted lines, so the two can
    disagree on these sub-sales. Duplicates are counted and line ids are ignored. The tables are
    unioned and aggregated to avoid a many-to-many join between identical lines.
    """
    tables = SourceTables(spark, source)
    compare_cols = ["idventa_menudeo", "idcatalogo", "cantidad", "importe"]
    staging = tables[STAGING_LINES].select(
        *compare_cols, F.lit(False).alias("is_posted")
    )
    posted = tables[POSTED_LINES].select(*compare_cols, F.lit(True).alias("is_posted"))
    finding = (
        F.when(F.sum("posted") == 0, "staging_only")
        .when(F.sum("staging") == 0, "posted_only")
        .when(F.bool_or(F.col("staging") != F.col("posted")), "different")
    )
    return (
        staging.union(posted)
        .groupBy(compare_cols)
        .agg(
            F.count_if(~F.col("is_posted")).alias("staging"),
            F.count_if("is_posted").alias("posted"),
        )
        .groupBy("idventa_menudeo")
        .agg(
            finding.alias("finding"),
            F.sum("staging").alias("staging_lines"),
            F.sum("posted").alias("posted_lines"),
            money_sum(F.col("importe") * F.col("staging")).alias("staging_amount"),
            money_sum(F.col("importe") * F.col("posted")).alias("posted_amount"),
        )
        .filter(all_not_null("finding"))
    )


def payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find sales whose authorised payments do not match the settled amount on the sale.

    The bank may send several notifications with the same `referencia`; only the latest authorised
    one per sale is counted. Sales with a null total or balance cannot be checked and are skipped.
    """
    tables = SourceTables(spark, source)
    payment_totals = (
        deduplicate_payments(tables[PAYMENTS])
        .groupBy("idventa")
        .agg(F.sum("monto").alias("received"), F.count("*").alias("payments"))
    )
    finding = (
        F.when(F.col("payments") == 0, "no_payment")
        .when(F.col("difference") < 0, "short")
        .otherwise("over")
    )
    return (
        all_sales(tables)
        .filter(all_not_null("total", "adeudo"))
        .join(payment_totals, "idventa", "left")
        .select(
            "idventa",
            to_money(F.col("total") - F.col("adeudo")).alias("settled"),
            to_money("received").alias("received"),
            zero_if_null("payments").alias("payments"),
        )
        .withColumn("difference", to_money(F.col("received") - F.col("settled")))
        .filter(F.col("difference") != 0)
        .withColumn("finding", finding)
    )
