"""Month-end receivables, reconstructed from payments since the source only has current balances."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.datasets.dataset import Dataset
from mostrador.functions.dates import month_start, is_on_or_before_day
from mostrador.functions.measures import to_money, money_sum, zero_if_null
from mostrador.plans.sales import all_sales, deduplicate_payments
from mostrador.settings import AS_OF
from mostrador.sources.schemas import PAYMENTS, SALES
from mostrador.sources.tables import SourceTables


def month_end_debts(tables: SourceTables, as_of: date = AS_OF) -> DataFrame:
    """Return one row per customer and month, from their first sale through the `as_of` month.

    A sale's balance changes only in its sale and payment months. These deltas are aggregated per
    customer before inactive months are forward-filled, which avoids exploding every sale by month.
    """
    as_of_month = F.lit(as_of.replace(day=1))
    sales_df = all_sales(tables).filter(is_on_or_before_day("fecha_venta", as_of))
    monthly_changes_df = (
        _compute_balance_changes(sales_df, deduplicate_payments(tables[PAYMENTS]))
        .filter(F.col("month_start") <= as_of_month)
        .groupBy("idcliente", F.col("month_start").alias("changed"))
        .agg(*(F.sum(name).alias(name) for name in ("billed", "change", "opened")))
    )
    customer_window = Window.partitionBy("idcliente").orderBy("changed")
    fill_end_month = F.coalesce(
        F.add_months(F.lead("changed").over(customer_window), -1), as_of_month
    )
    running_totals_df = monthly_changes_df.withColumns(
        {
            "closing": to_money(F.sum("change").over(customer_window)),
            "open_orders": F.sum("opened").over(customer_window),
            "months": F.sequence("changed", fill_end_month, F.expr("INTERVAL 1 MONTH")),
        }
    )
    billed, balance_change = (
        to_money(F.when(F.col("month_start") == F.col("changed"), F.col(name)))
        for name in ("billed", "change")
    )
    return running_totals_df.withColumn("month_start", F.explode("months")).select(
        "idcliente",
        "month_start",
        to_money(F.col("closing") - balance_change).alias("opening"),
        billed.alias("billed"),
        to_money(billed - balance_change).alias("settled"),
        "closing",
        "open_orders",
    )


def _compute_balance_changes(sales_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Compute the `billed` amount, balance `change` and open-order delta per sale and month.

    Payments that predate a sale are attributed to the sale month. `opened` is 1 when the balance
    becomes positive, -1 when it is settled, and 0 otherwise.
    """
    payments_by_month = payments_df.groupBy(
        "idventa", month_start("fecha_autorizacion")
    )
    sale_struct = F.struct("idcliente", "total", "adeudo").alias("sale")
    events_df = sales_df.select(
        "idventa", month_start("fecha_venta"), sale_struct
    ).unionByName(
        payments_by_month.agg(money_sum("monto").alias("paid")),
        allowMissingColumns=True,
    )

    sale_window = Window.partitionBy("idventa").orderBy(
        "month_start", F.isnotnull("sale")
    )
    paid_later = F.sum("paid").over(
        sale_window.rowsBetween(1, Window.unboundedFollowing)
    )
    sale_events_df = events_df.withColumns(
        {
            "billed": to_money("sale.total"),
            "sale": F.last("sale", ignorenulls=True).over(sale_window),
            "paid_later": to_money(paid_later),
        }
    ).filter("sale IS NOT NULL")
    balance = to_money("sale.adeudo") + F.col("paid_later")
    is_open = (balance > 0).cast("int")
    return sale_events_df.select(
        "sale.idcliente",
        "month_start",
        "billed",
        to_money(balance - to_money(F.lag(balance).over(sale_window))).alias("change"),
        (is_open - zero_if_null(F.lag(is_open).over(sale_window))).alias("opened"),
    )


RECEIVABLES_HISTORY = Dataset("receivables_history", (SALES, PAYMENTS), month_end_debts)


def receivables_history(
    spark: SparkSession, source: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Publish each customer's month-end balance with the monthly billed and settled amounts.

    A sale's month-end balance is its current balance plus any payments authorised after that month.
    """
    return RECEIVABLES_HISTORY.refresh(spark, source, target, as_of=as_of)
