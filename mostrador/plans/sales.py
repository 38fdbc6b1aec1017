"""Sales, first purchases and payments. Sales are included regardless of status."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.dates import is_after_day, in_years, is_on_or_before_day
from mostrador.functions.measures import money_sum, safe_divide, integer_sum
from mostrador.functions.nulls import all_not_null
from mostrador.operators.selection import first_per_key
from mostrador.operators.series import fill_missing_days
from mostrador.plans.channels import with_channel
from mostrador.sources.schemas import SALES
from mostrador.sources.tables import SourceTables

SALE_KEYS = {"id": "idventa", "idcliente_full": "idcliente"}


def is_paid() -> Column:
    """Check for a balance of exactly zero; overpaid or null balances do not count as paid."""
    return F.col("adeudo") == 0


def sales_and_orders_aggregates() -> list[Column]:
    """Return the `sales` (at distributor price) and `orders` aggregates for sale-level rows."""
    return [money_sum("total").alias("sales"), F.count("*").alias("orders")]


def sales_and_orders_rollups() -> list[Column]:
    """Return aggregates that roll up pre-aggregated `sales` and `orders` columns."""
    return [money_sum("sales").alias("sales"), integer_sum("orders").alias("orders")]


def distinct_customers() -> Column:
    """Return the distinct customer count as `customers`."""
    return F.count_distinct("idcliente").alias("customers")


def avg_ticket(amount_col: str = "sales", orders_col: str = "orders") -> Column:
    """Return the average order value as `avg_ticket`, or null if there are no orders."""
    return safe_divide(amount_col, orders_col).alias("avg_ticket")


def sale_year() -> Column:
    return F.year("fecha_venta").alias("sale_year")


def all_sales(tables: SourceTables) -> DataFrame:
    return tables[SALES].withColumnsRenamed(SALE_KEYS)


def dated_sales(tables: SourceTables) -> DataFrame:
    return all_sales(tables).filter(all_not_null("fecha_venta"))


def sales_after(tables: SourceTables, day: date) -> DataFrame:
    return all_sales(tables).filter(is_after_day("fecha_venta", day))


def sales_in_years(tables: SourceTables, years: Iterable[int]) -> DataFrame:
    return all_sales(tables).filter(in_years("fecha_venta", years))


def customer_sales(tables: SourceTables) -> DataFrame:
    """Return dated sales with a customer id, even if it is missing from the customers table."""
    return all_sales(tables).filter(all_not_null("idcliente", "fecha_venta"))


def paid_purchases(sales: DataFrame) -> DataFrame:
    """Filter to sales eligible as a first purchase: paid, dated and with a customer id."""
    return sales.filter(is_paid() & all_not_null("idcliente", "fecha_venta"))


def first_purchases(tables: SourceTables) -> DataFrame:
    """Return the date and id of each customer's earliest paid sale, breaking ties by lowest id."""
    paid_sales = paid_purchases(all_sales(tables)).select(
        "idcliente", "fecha_venta", "idventa"
    )
    return first_per_key(paid_sales, ["idcliente"], ["fecha_venta", "idventa"])


def first_purchase_days(tables: SourceTables, *keys: str) -> DataFrame:
    """Return the date of the earliest paid sale as `primer_compra`, grouped by `keys`."""
    paid_sales = paid_purchases(all_sales(tables))
    return paid_sales.groupBy(*keys).agg(
        F.to_date(F.min("fecha_venta")).alias("primer_compra")
    )


def authorised_payments(payments: DataFrame) -> DataFrame:
    """Filter to bank-authorised payment notifications that have a sale id."""
    return payments.filter(all_not_null("idventa", "fecha_autorizacion"))


def payment_key() -> list[Column]:
    """Return the deduplication key for payment notifications: `referencia`, or `id` if null."""
    return [
        F.col("referencia"),
        F.when(F.isnull("referencia"), F.col("id")).alias("lone_id"),
    ]


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Keep the authorised notification with the highest id per `idventa` and payment key."""
    latest_notification = F.max_by(
        F.struct("id", "monto", "fecha_autorizacion"), "id"
    ).alias("notice")
    grouped = payments.filter(all_not_null("fecha_autorizacion")).groupBy(
        "idventa", *payment_key()
    )
    return grouped.agg(latest_notification).select("idventa", "notice.*")


def first_payments(payments: DataFrame) -> DataFrame:
    """Return the earliest `fecha_autorizacion` per `idventa`, which may precede the sale."""
    first_authorised_at = F.min("fecha_autorizacion").alias("fecha_autorizacion")
    return authorised_payments(payments).groupBy("idventa").agg(first_authorised_at)


def purchase_profiles(tables: SourceTables, as_of: date) -> DataFrame:
    """Compute `recency_days`, `orders` and `sales` per customer, up to and including `as_of`."""
    sales = customer_sales(tables).filter(is_on_or_before_day("fecha_venta", as_of))
    recency = F.datediff(F.lit(as_of), F.to_date(F.max("fecha_venta"))).alias(
        "recency_days"
    )
    profiles = sales.groupBy("idcliente").agg(recency, *sales_and_orders_aggregates())
    return profiles.select("idcliente", "recency_days", "orders", "sales")


def daily_channel_totals(sales: DataFrame, tables: SourceTables) -> DataFrame:
    """Aggregate `sales` and `orders` by `channel` and day (`fecha`), for days with dated sales."""
    channel_sales = with_channel(sales.filter(all_not_null("fecha_venta")), tables)
    grouped = channel_sales.groupBy("channel", F.to_date("fecha_venta").alias("fecha"))
    return grouped.agg(*sales_and_orders_aggregates())


def daily_channel_series(tables: SourceTables) -> DataFrame:
    """Return `daily_channel_totals` for the full sales history, zero-filling missing days."""
    return fill_missing_days(
        daily_channel_totals(all_sales(tables), tables), "fecha", ["channel"]
    )
