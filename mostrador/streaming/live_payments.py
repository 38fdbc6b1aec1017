"""Streaming jobs that maintain tables from bank payment notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.nulls import all_not_null
from mostrador.operators.joins import skewed_lookup
from mostrador.operators.selection import last_per_key
from mostrador.plans.sales import authorised_payments, payment_key
from mostrador.session import stage
from mostrador.sinks.merge import (
    BUCKET_COLUMN,
    bucket_origin,
    cluster_for_write,
    id_bucket,
    read_rows_by_key,
)
from mostrador.sinks.published import PublishedTable, resolve_target
from mostrador.sources.schemas import PAYMENTS, SALES
from mostrador.sources.tables import SourceTables
from mostrador.streaming.runner import AVAILABLE_NOW, StreamTrigger, run_stream


def stream_payment_dedup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate bank notifications into a table with one current row per payment.

    The notification with the highest id is kept. Each batch appends the payments it updated. The
    `notices` count increases monotonically, so the table uses it as the version column.
    """
    table = PublishedTable(
        spark, target, "live_payments", key=["payment"], newest_by=["notices"]
    )
    notifications = SourceTables(spark, source).stream(PAYMENTS, pace.files_per_batch)
    payments = last_per_key(
        notifications.withColumn("payment", F.struct(*payment_key())),
        ["payment"],
        ["id"],
        F.count("*").alias("notices"),
        F.min("fecha_registro").alias("first_seen"),
    ).drop("fecha_registro")
    result = run_stream(
        payments, "update", lambda df, _: table.append(df), [table], pace
    )
    return result.drop("payment")


def stream_sale_payment_match(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    within_days: int = 7,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Match the sales and payments streams to show which sales were paid within `within_days`.

    Either side may arrive first or arbitrarily late, and unpaid sales must be emitted immediately.
    A stream-stream outer join supports neither requirement, so both streams are appended to one
    event log bucketed by sale id. Each batch rematches and appends only the sales it references.
    """
    tables = SourceTables(spark, source)
    target = resolve_target(spark, target)
    history = PublishedTable(spark, target, "live_sale_events", BUCKET_COLUMN)
    matches = PublishedTable(
        spark, target, "live_sale_payments", key=["idventa"], newest_by=["matches"]
    )
    sales = tables.stream(SALES, pace.files_per_batch).filter(
        all_not_null("fecha_venta")
    )
    notifications = authorised_payments(tables.stream(PAYMENTS, pace.files_per_batch))
    events = sales.selectExpr("id AS idventa", "fecha_venta").unionByName(
        notifications.select("idventa", "fecha_autorizacion"), allowMissingColumns=True
    )

    def write_batch(batch_df: DataFrame, run_id: str) -> None:
        origin = bucket_origin(history, batch_df, "idventa")
        incoming = stage(batch_df.select("*", id_bucket("idventa", **origin)), spark)
        history.append(cluster_for_write(incoming, BUCKET_COLUMN), run_id, origin)
        affected_sale_events = stage(read_rows_by_key(history, incoming, "idventa"))
        matches.append(_match_events(affected_sale_events, within_days), run_id)

    return run_stream(events, "append", write_batch, [matches, history], pace)


def _match_events(events: DataFrame, within_days: int) -> DataFrame:
    """Aggregate on-time payments per sale. Sale events self-join, so unpaid sales are retained."""
    sales = events.filter(all_not_null("fecha_venta")).select("idventa", "fecha_venta")
    deadline = F.col("fecha_venta") + F.make_dt_interval(F.lit(within_days))
    is_on_time = F.col("fecha_autorizacion").between(F.col("fecha_venta"), deadline)
    return (
        skewed_lookup(events.drop("fecha_venta"), sales, "idventa", how="inner")
        .groupBy("idventa", "fecha_venta")
        .agg(
            F.count_if(is_on_time).alias("matches"),
            F.min(F.when(is_on_time, F.col("fecha_autorizacion"))).alias("paid_at"),
        )
    )
