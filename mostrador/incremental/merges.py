"""Key-based upserts. `merge_action` records the action of the last merge that changed each row."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.dates import is_before
from mostrador.incremental.arrivals import HighWaterMark
from mostrador.operators.pruning import id_ranges, in_id_ranges
from mostrador.plans.lines import latest_line_versions
from mostrador.plans.sales import first_payments, sales_in_years
from mostrador.session import stage
from mostrador.settings import ACTIVE_YEARS, ARRIVAL_CUTOFF
from mostrador.sinks.merge import (
    BUCKET_COLUMN,
    bucket_origin,
    cluster_for_write,
    id_bucket,
    read_rows_by_key,
    upsert,
)
from mostrador.sinks.published import PublishedTable
from mostrador.sources.schemas import PAYMENTS, POSTED_LINES, SALES, STAGING_LINES
from mostrador.sources.tables import SourceTables

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def active_sales_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    active_years: Sequence[int] = ACTIVE_YEARS,
    arrival_cutoff: datetime = ARRIVAL_CUTOFF,
) -> DataFrame:
    """Merge the sales and payments that arrived since the last run into the published active sales.

    If the table does not exist or covers different years, it is first initialized with the rows
    that arrived before `arrival_cutoff`. Processing then resumes from the table's high-water marks.
    A new sale is joined to all of its payments, since a payment may arrive before its sale. An
    existing sale is updated only if a new payment was authorised before any of its previous ones.
    """
    tables = SourceTables(spark, source)
    table = PublishedTable(spark, target, "active_sales_merged", BUCKET_COLUMN)
    sales = sales_in_years(tables, active_years)
    payments = tables[PAYMENTS]
    source_dfs = {SALES: sales, PAYMENTS: payments}
    bucket_params = bucket_origin(table, sales, "idventa")
    bucket = id_bucket("idventa", **bucket_params)
    if table.marks().get("active_years") != sorted(active_years):
        is_before_cutoff = is_before("fecha_registro", arrival_cutoff)
        initial_load = _with_first_payment(
            sales.filter(is_before_cutoff), payments.filter(is_before_cutoff)
        )
        marks = dict.fromkeys(source_dfs, HighWaterMark(arrival_cutoff.isoformat()))
        marks |= {"active_years": sorted(active_years), **bucket_params}
        table.replace(
            cluster_for_write(
                _with_merge_action(initial_load, UNCHANGED, bucket), BUCKET_COLUMN
            ),
            marks=marks,
        )

    stored_marks = {name: HighWaterMark(*table.marks()[name]) for name in source_dfs}
    latest_marks = {
        name: stored_marks[name].advanced(df) for name, df in source_dfs.items()
    }
    new_rows = {
        name: df.filter(stored_marks[name].unread(latest_marks[name]))
        for name, df in source_dfs.items()
    }
    new_payments = first_payments(new_rows[PAYMENTS]).toDF(
        "idventa", "newly_authorised"
    )
    affected_keys = (
        new_rows[SALES].select("idventa").union(new_payments.select("idventa"))
    )
    existing_sales = stage(
        read_rows_by_key(
            table, stage(affected_keys.select("idventa", bucket)), "idventa"
        )
    )

    first_authorised_at = F.least("fecha_autorizacion", "newly_authorised")
    updates = (
        existing_sales.join(new_payments, "idventa")
        .filter(~first_authorised_at.eqNullSafe(F.col("fecha_autorizacion")))
        .withColumn("fecha_autorizacion", first_authorised_at)
        .drop("newly_authorised", "merge_action", BUCKET_COLUMN)
    )
    candidate_payments = payments.filter(
        in_id_ranges("idventa", id_ranges(new_rows[SALES], "idventa"))
    )
    inserts = _with_first_payment(
        new_rows[SALES].join(existing_sales, "idventa", "left_anti"), candidate_payments
    )
    changes = _with_merge_action(inserts, INSERTED, bucket).unionByName(
        _with_merge_action(updates, UPDATED, bucket)
    )
    upsert(
        table,
        changes,
        "idventa",
        _build_action_conditions(),
        latest_marks | bucket_params,
    )
    return table.read().drop(BUCKET_COLUMN)


def line_staging_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest version of each staging line into a copy of the posted lines.

    Only new or changed lines are upserted, and nothing is deleted.
    """
    tables = SourceTables(spark, source)
    table = PublishedTable(spark, target, "posted_lines_merged", BUCKET_COLUMN)
    posted_lines = tables[POSTED_LINES]
    line_ids = posted_lines.select("id").union(tables[STAGING_LINES].select("id"))
    bucket_params = bucket_origin(table, line_ids, "id")
    bucket = id_bucket("id", **bucket_params)
    existing_lines = (
        table.read()
        if table.current()
        else _with_merge_action(posted_lines, UNCHANGED, bucket)
    )

    payload = F.struct(*(name for name in posted_lines.columns if name != "id"))
    action = F.when(F.isnull("stored"), INSERTED).otherwise(UPDATED)
    changed_lines = (
        latest_line_versions(tables)
        .join(existing_lines.select("id", payload.alias("stored")), "id", "left")
        .filter(~payload.eqNullSafe(F.col("stored")))
    )
    changes = _with_merge_action(changed_lines, action, bucket).select(
        existing_lines.columns
    )
    upsert(
        table,
        changes,
        "id",
        _build_action_conditions(),
        bucket_params,
        initial=existing_lines,
    )
    return table.read().drop(BUCKET_COLUMN)


def _with_first_payment(sales: DataFrame, payments: DataFrame) -> DataFrame:
    headers = sales.selectExpr(
        "idventa", "fecha_venta", "total AS total_precio_distribuidor"
    )
    return headers.join(first_payments(payments), "idventa", "left")


def _with_merge_action(
    df: DataFrame, action: Column | str, bucket: Column
) -> DataFrame:
    return df.select("*", F.lit(action).alias("merge_action"), bucket)


def _build_action_conditions() -> dict[str, Column]:
    return {action: F.col("merge_action") == action for action in (INSERTED, UPDATED)}
