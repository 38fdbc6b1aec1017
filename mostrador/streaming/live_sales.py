"""Streaming jobs that maintain tables from sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators.selection import first_per_key
from mostrador.plans.sales import (
    SALE_KEYS,
    avg_ticket,
    daily_channel_totals,
    paid_purchases,
)
from mostrador.sinks.published import PublishedTable
from mostrador.sources.schemas import SALES
from mostrador.sources.tables import SourceTables
from mostrador.streaming.runner import AVAILABLE_NOW, StreamTrigger, run_stream


def stream_channel_daily(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily sales, orders and average ticket per channel as sales arrive.

    The state has one row per day and channel, so the whole table is overwritten after every batch.
    Customers and segment rules are read once, when the job starts.
    """
    tables = SourceTables(spark, source)
    table = PublishedTable(spark, target, "live_channel_daily")
    sales = tables.stream(SALES, pace.files_per_batch).withColumnsRenamed(SALE_KEYS)
    totals = daily_channel_totals(sales, tables)
    daily_metrics = totals.select("fecha", "channel", "orders", "sales", avg_ticket())
    return run_stream(
        daily_metrics, "complete", lambda df, _: table.replace(df), [table], pace
    )


def stream_first_purchase(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each customer's first paid purchase, accounting for late-arriving sales.

    Each batch appends the customers it updated. The `paid_orders` count increases monotonically,
    so the table uses it as the version column.
    """
    table = PublishedTable(
        spark,
        target,
        "live_first_purchase",
        key=["idcliente"],
        newest_by=["paid_orders"],
    )
    sales = SourceTables(spark, source).stream(SALES, pace.files_per_batch)
    order_by = ["fecha_venta", "idventa"]
    purchases = paid_purchases(sales.withColumnsRenamed(SALE_KEYS))
    first_purchases = first_per_key(
        purchases.select("idcliente", *order_by, "idsucursal"),
        ["idcliente"],
        order_by,
        F.count("*").alias("paid_orders"),
    ).select(
        "idcliente",
        "idventa",
        F.to_date("fecha_venta").alias("primer_compra"),
        "idsucursal",
        "paid_orders",
    )
    return run_stream(
        first_purchases, "update", lambda df, _: table.append(df), [table], pace
    )
