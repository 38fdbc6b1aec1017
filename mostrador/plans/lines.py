"""Retail lines with their sub-sale, sale and product. Duplicate lines and returns are included."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.measures import to_money, zero_if_null
from mostrador.functions.nulls import all_not_null
from mostrador.functions.text import matches_label
from mostrador.operators.distinct_counts import sums_and_distinct_counts
from mostrador.operators.joins import lookup
from mostrador.operators.pruning import id_span, in_id_ranges
from mostrador.operators.salting import HotKeys
from mostrador.operators.selection import last_per_key
from mostrador.plans.code_lists import code_list_entries, with_list_name
from mostrador.sources.schemas import POSTED_LINES, PRODUCTS, STAGING_LINES, SUB_SALES
from mostrador.sources.tables import SourceTables

# Divisions that classify a sale as an experience, and the labels of the two sale types.
EXPERIENCE_DIVISIONS = ("Experiencias", "Eventos")
EXPERIENCE_SALE = "Experiencias"
PRODUCT_SALE = "Productos"

LINE_KEYS = {"id": "line_id", "fecha_registro": "line_registered"}

# The latest version of a line sorts last by these columns, with nulls first. The value columns
# break ties between versions that arrived together, so the result does not depend on read order.
VERSION_ORDER = ("fecha_registro", "cantidad", "importe", "idcatalogo")


def line_totals(
    lines: DataFrame, keys: Sequence[str], subtotals: int = 0, **id_cols: str
) -> DataFrame:
    """Aggregate lines by `keys` into `amount` at retail price, `units` and distinct `orders`.

    `id_cols` adds more distinct counts. `subtotals` rolls up that many trailing keys, with `depth`
    marking the level. A sale can span several groups, so distinct counts are computed per level.
    """
    sums = {"amount": "importe", "units": "cantidad"}
    totals = sums_and_distinct_counts(
        lines, keys, sums, {"orders": "idventa", **id_cols}, subtotals
    )
    totals = totals.withColumns(
        {"amount": to_money("amount"), "units": zero_if_null("units")}
    )
    return totals if subtotals else totals.drop("depth")


def is_purchase_line() -> Column:
    """Match lines with a positive quantity and a product ID, excluding returns and empty lines."""
    return (F.col("cantidad") > 0) & all_not_null("idcatalogo")


def sub_sales(tables: SourceTables) -> DataFrame:
    """Return one row per `idventa_menudeo`, with `idventa`, buyer `id_salon` and `fecha_pedido`."""
    return tables[SUB_SALES].withColumnsRenamed(
        {
            "id": "idventa_menudeo",
            "idcliente_full": "id_salon",
            "fecha_venta": "fecha_pedido",
        }
    )


class SaleRangeFilters(NamedTuple):
    """Range filters on `idventa` and `idventa_menudeo` that cover all rows for a set of sales."""

    of_sales: Column
    of_sub_sales: Column


def build_range_filters(sales: DataFrame, tables: SourceTables) -> SaleRangeFilters:
    """Build ID range filters for `sales` and their sub-sales to prune older rows before a shuffle."""
    sales_filter = in_id_ranges("idventa", id_span(sales, "idventa"))
    sub_sale_span = id_span(sub_sales(tables).filter(sales_filter), "idventa_menudeo")
    return SaleRangeFilters(
        sales_filter, in_id_ranges("idventa_menudeo", sub_sale_span)
    )


def join_sub_sales(
    sales: DataFrame,
    tables: SourceTables,
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join sub-sales to their parent `sales`; a left join also keeps unmatched sub-sales."""
    sub_sales_df = (
        sub_sales(tables) if where is None else sub_sales(tables).filter(where)
    )
    return lookup(sub_sales_df, sales, "idventa", how=how, hot=hot_sales(tables))


def hot_sales(tables: SourceTables) -> HotKeys:
    """Return the hot sale keys in the sub-sales table."""
    return tables.hot_keys(SUB_SALES, "idventa")


def hot_salons(tables: SourceTables) -> HotKeys:
    """Return the hot buyer keys in the sub-sales table, such as the walk-in buyer."""
    return tables.hot_keys(SUB_SALES, "idcliente_full")


def staging_lines(tables: SourceTables) -> DataFrame:
    return tables[STAGING_LINES].withColumnsRenamed(LINE_KEYS)


def hot_sub_sales(tables: SourceTables) -> HotKeys:
    """Return the hot sub-sale keys in the staging lines, e.g. from a line resent many times."""
    return tables.hot_keys(STAGING_LINES, "idventa_menudeo")


def join_staging_lines(
    sub_sales_df: DataFrame, tables: SourceTables, where: Column | None = None
) -> DataFrame:
    """Inner-join staging lines, optionally filtered by `where`, to the given sub-sales.

    Join sub-sales to sales first so that the lines, by far the largest table, shuffle only once.
    """
    lines = (
        staging_lines(tables) if where is None else staging_lines(tables).filter(where)
    )
    return lookup(
        lines, sub_sales_df, "idventa_menudeo", how="inner", hot=hot_sub_sales(tables)
    )


def latest_line_versions(tables: SourceTables) -> DataFrame:
    """Return the latest version of each staging line by `id`, with its `idventa_menudeo`."""
    order_by = [*VERSION_ORDER, "idventa_menudeo"]
    return last_per_key(tables[STAGING_LINES].select("id", *order_by), ["id"], order_by)


def sub_sale_totals(tables: SourceTables, where: Column | None = None) -> DataFrame:
    """Return `line_count` and `amount` per `idventa_menudeo`, for jobs needing no product data."""
    lines = (
        tables[STAGING_LINES] if where is None else tables[STAGING_LINES].filter(where)
    )
    aggregates = [F.count("*").alias("line_count"), F.sum("importe").alias("amount")]
    return lines.groupBy("idventa_menudeo").agg(*aggregates)


def sale_line_totals(sales: DataFrame, tables: SourceTables) -> DataFrame:
    """Return `line_count` and `amount` for each `idventa` with lines in the ID range of `sales`."""
    range_filters = build_range_filters(sales, tables)
    return (
        sub_sale_totals(tables, range_filters.of_sub_sales)
        .join(sub_sales(tables).filter(range_filters.of_sales), "idventa_menudeo")
        .groupBy("idventa")
        .agg(F.sum("line_count").alias("line_count"), F.sum("amount").alias("amount"))
    )


def products(tables: SourceTables) -> DataFrame:
    return tables[PRODUCTS].selectExpr(
        "id AS idcatalogo", "producto", "division AS iddivision"
    )


def with_product(rows: DataFrame, tables: SourceTables) -> DataFrame:
    """Add the `producto` and `division` names for each row's `idcatalogo`, null if unknown."""
    joined = lookup(rows, products(tables), "idcatalogo")
    return with_list_name(joined, tables, "divisiones", "iddivision", "division").drop(
        "iddivision"
    )


def posted_line_kinds(tables: SourceTables) -> DataFrame:
    """Return posted lines with an `is_experience` flag, null if the division is unknown."""
    divisions = code_list_entries(tables, "divisiones").select(
        F.col("id").alias("iddivision"),
        matches_label("nombre", *EXPERIENCE_DIVISIONS).alias("is_experience"),
    )
    lines = lookup(tables[POSTED_LINES], products(tables), "idcatalogo")
    return lookup(lines, divisions, "iddivision")


def sale_type(has_experience: str) -> Column:
    """Return `tipo`: an experience sale if any line is an experience, otherwise a product sale."""
    return (
        F.when(F.col(has_experience), EXPERIENCE_SALE)
        .otherwise(PRODUCT_SALE)
        .alias("tipo")
    )


def line_kinds_per_sale(posted_lines: DataFrame, sub_sales_df: DataFrame) -> DataFrame:
    """Aggregate `posted_line_kinds` rows into `has_experience` and `has_other` per `idventa`."""
    is_experience = F.col("is_experience").eqNullSafe(True)
    flags = {"has_experience": is_experience, "has_other": ~is_experience}
    return (
        posted_lines.groupBy("idventa_menudeo")
        .agg(*(F.bool_or(condition).alias(flag) for flag, condition in flags.items()))
        .join(sub_sales_df, "idventa_menudeo")
        .groupBy("idventa")
        .agg(*(F.bool_or(flag).alias(flag) for flag in flags))
    )


def experience_sales(
    tables: SourceTables, range_filters: SaleRangeFilters
) -> DataFrame:
    """Return each in-range `idventa` with `has_experience`, shuffling only experience lines."""
    lines = posted_line_kinds(tables).filter(
        range_filters.of_sub_sales & F.col("is_experience")
    )
    sub_sales_df = sub_sales(tables).filter(range_filters.of_sales)
    return line_kinds_per_sale(lines, sub_sales_df).drop("has_other")
