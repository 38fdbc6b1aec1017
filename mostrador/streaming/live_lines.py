"""Streaming jobs that maintain tables from retail line items."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.dates import is_after_day
from mostrador.functions.measures import money_sum, integer_sum
from mostrador.functions.nulls import all_not_null
from mostrador.operators.joins import lookup, filter_referenced_rows, skewed_lookup
from mostrador.operators.pruning import id_ranges, in_id_ranges
from mostrador.operators.salting import hot_keys
from mostrador.operators.selection import top_rows
from mostrador.plans.lines import LINE_KEYS, VERSION_ORDER, sub_sales, with_product
from mostrador.plans.sales import dated_sales
from mostrador.session import stage
from mostrador.settings import DETAIL_AFTER
from mostrador.sinks.merge import (
    BUCKET_COLUMN,
    bucket_origin,
    cluster_for_write,
    id_bucket,
    read_rows_by_key,
)
from mostrador.sinks.published import PublishedTable, resolve_target
from mostrador.sources.schemas import STAGING_LINES
from mostrador.sources.tables import SourceTables
from mostrador.streaming.runner import AVAILABLE_NOW, StreamTrigger, run_stream


def stream_retail_detail(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    detail_after: date = DETAIL_AFTER,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Enrich incoming lines with sale, product and division, and append them to the detail table.

    Lines with no matching dated sale go to `live_retail_detail_unmatched`, and lines of sales on
    or before `detail_after` are skipped. Lookup tables are re-read at the start of each batch.
    """
    target = resolve_target(spark, target)
    detail_table = PublishedTable(spark, target, "live_retail_detail")
    unmatched_table = PublishedTable(spark, target, "live_retail_detail_unmatched")

    def write_batch(lines: DataFrame, run_id: str) -> None:
        tables = SourceTables(spark, source)
        parent_sales = _lookup_dated_sub_sales(lines, tables)
        skewed_keys = hot_keys(lines, "idventa_menudeo")
        unmatched = lookup(
            lines, parent_sales, "idventa_menudeo", how="left_anti", hot=skewed_keys
        )
        unmatched_table.append(unmatched, run_id)
        recent_sales = parent_sales.filter(is_after_day("fecha_venta", detail_after))
        matched = lookup(
            lines, recent_sales, "idventa_menudeo", how="inner", hot=skewed_keys
        )
        enriched = with_product(matched, tables).selectExpr(
            "line_id",
            "to_date(fecha_venta) AS fecha_venta",
            "idventa",
            "idsucursal",
            "id_salon",
            "idcatalogo",
            "producto AS nombre_producto",
            "division",
            "cantidad",
            "importe AS importe_precio_publico",
        )
        detail_table.append(enriched, run_id)

    lines = SourceTables(spark, source).stream(STAGING_LINES, pace.files_per_batch)
    stream_df = lines.withColumnsRenamed(LINE_KEYS)
    return run_stream(
        stream_df, "append", write_batch, [detail_table, unmatched_table], pace
    )


def stream_best_sellers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    top: int = 20,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the top products by units sold, handling duplicate and corrected lines.

    Only the latest version of a line counts, and corrections may arrive at any time. The full
    history is too large for streaming state, so it is stored in `live_line_changes`, an
    append-only change log that pairs each new latest version with the one it replaced. Product
    totals are updated incrementally by adding the new version and retracting the old one, so
    earlier lines are never re-aggregated.
    """
    target = resolve_target(spark, target)
    history = PublishedTable(spark, target, "live_line_changes", BUCKET_COLUMN)
    totals = PublishedTable(
        spark, target, "live_product_totals", key=["idcatalogo"], newest_by=["changes"]
    )
    best_sellers = PublishedTable(spark, target, "live_best_sellers")

    def write_batch(batch_df: DataFrame, run_id: str) -> None:
        origin = bucket_origin(history, batch_df, "id")
        incoming = batch_df.select("*", id_bucket("id", **origin))
        existing = (
            read_rows_by_key(history, incoming, "id")
            if history.current()
            else incoming.limit(0)
        )
        changes = _newer_versions(incoming, existing).withColumn("batch", F.lit(run_id))
        history.append(cluster_for_write(changes, BUCKET_COLUMN), run_id, origin)

        # A replayed batch finds no newer versions, so read its changes back from the table.
        deltas = _compute_product_deltas(
            history.read_last_load().filter(F.col("batch") == run_id)
        )
        if totals.current():
            deltas = deltas.unionByName(
                filter_referenced_rows(totals.read(), deltas, "idcatalogo")
            )
        totals.append(_product_totals(deltas), run_id)
        sold_products = totals.read().filter("line_count > 0").drop("changes")
        order_by = [F.desc("units"), "idcatalogo"]
        best_sellers.replace(
            top_rows(sold_products, top, order_by, rank="product_rank")
        )

    lines = SourceTables(spark, source).stream(STAGING_LINES, pace.files_per_batch)
    stream_df = lines.select("id", F.struct(*VERSION_ORDER).alias("version"))
    return run_stream(
        stream_df, "append", write_batch, [best_sellers, totals, history], pace
    )


def _lookup_dated_sub_sales(lines: DataFrame, tables: SourceTables) -> DataFrame:
    """Return the sub-sales referenced by `lines`, joined to their dated sales.

    Both table scans are pruned to the id ranges the batch references. Each step is staged so that
    Spark knows its size, which avoids shuffling either table when the batch can be broadcast.
    """
    range_filter = in_id_ranges("idventa_menudeo", id_ranges(lines, "idventa_menudeo"))
    candidates = sub_sales(tables).filter(range_filter).drop("fecha_pedido")
    referenced = stage(filter_referenced_rows(candidates, lines, "idventa_menudeo"))
    sales = dated_sales(tables).filter(
        in_id_ranges("idventa", id_ranges(referenced, "idventa"))
    )
    headers = sales.select("idventa", "fecha_venta", "idsucursal")
    return stage(skewed_lookup(referenced, headers, "idventa", how="inner"))


def _newer_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each id's latest incoming `version` if newer than any existing one (`replaced`)."""
    previous = existing.selectExpr("id", BUCKET_COLUMN, "version AS replaced")
    return (
        incoming.unionByName(previous, allowMissingColumns=True)
        .groupBy("id", BUCKET_COLUMN)
        .agg(F.max("version").alias("version"), F.max("replaced").alias("replaced"))
        .filter("replaced IS NULL OR version > replaced")
    )


def _compute_product_deltas(changes: DataFrame) -> DataFrame:
    """Return signed product deltas that add each new version and retract the one it replaced."""
    signed_lines = changes.selectExpr(
        "stack(2, 1L, version, -1L, replaced) AS (sign, line)"
    )
    return signed_lines.selectExpr(
        "line.idcatalogo",
        "1L AS changes",
        "sign AS line_count",
        "sign * line.cantidad AS units",
        "if(sign > 0, line.importe, -line.importe) AS amount",
    )


def _product_totals(deltas: DataFrame) -> DataFrame:
    return (
        deltas.filter(all_not_null("idcatalogo"))
        .groupBy("idcatalogo")
        .agg(
            integer_sum("changes").alias("changes"),
            integer_sum("line_count").alias("line_count"),
            integer_sum("units").alias("units"),
            money_sum("amount").alias("amount"),
        )
    )
