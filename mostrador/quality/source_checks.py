"""Completeness and referential integrity checks for the source tables."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.measures import integer_sum
from mostrador.plans.code_lists import code_list_entries
from mostrador.sources.schemas import (
    CODE_LISTS,
    CUSTOMERS,
    PAYMENTS,
    POSTED_LINES,
    PRODUCTS,
    SALES,
    SCHEMAS,
    STAGING_LINES,
    SUB_SALES,
    TERMS,
    TEXT,
)
from mostrador.sources.tables import SourceTables


class ParentTable(NamedTuple):
    """A table, or one of its code lists, whose `id` is referenced by foreign keys."""

    table: str
    code_list: str | None = None


# Maps each parent to its child tables and their foreign key columns.
FOREIGN_KEYS = {
    ParentTable(CUSTOMERS): {
        SALES: "idcliente_full",
        SUB_SALES: "idcliente_full",
        TERMS: "idcliente",
    },
    ParentTable(SALES): {SUB_SALES: "idventa", PAYMENTS: "idventa"},
    ParentTable(SUB_SALES): {
        POSTED_LINES: "idventa_menudeo",
        STAGING_LINES: "idventa_menudeo",
    },
    ParentTable(PRODUCTS): {POSTED_LINES: "idcatalogo", STAGING_LINES: "idcatalogo"},
    ParentTable(CODE_LISTS, "divisiones"): {PRODUCTS: "division"},
    ParentTable(CODE_LISTS, "tipos_cliente"): {TERMS: "idtipo"},
}


def source_schema_check(spark: SparkSession, source: str) -> DataFrame:
    """Check every source table against its declared schema and count its null and blank values.

    Raises `SchemaError`, listing all problems at once, if a column is missing or has an
    incompatible type. Otherwise scans each table once and returns one row per column.
    """
    tables = SourceTables(spark, source)
    tables.check()
    return reduce(
        DataFrame.union, (_measure_completeness(tables, name) for name in SCHEMAS)
    )


def orphan_reference_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count null and orphaned foreign keys, which the refresh would drop or leave blank."""
    tables = SourceTables(spark, source)
    tables.check(
        name
        for parent in FOREIGN_KEYS
        for name in (parent.table, *FOREIGN_KEYS[parent])
    )
    return reduce(
        DataFrame.union, (_count_orphans(tables, parent) for parent in FOREIGN_KEYS)
    )


def _measure_completeness(tables: SourceTables, name: str) -> DataFrame:
    stat_exprs = []
    for field in SCHEMAS[name]:
        blank_count = (
            f"count_if(trim({field.name}) = '')" if field.dataType == TEXT else "0L"
        )
        stat_exprs.append(
            f"struct('{name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count, "
            f"count(*) - count({field.name}) AS null_count, {blank_count} AS blank_count)"
        )
    stats = tables[name].selectExpr(f"array({', '.join(stat_exprs)}) AS columns")
    return stats.select(F.inline("columns"))


def _count_orphans(tables: SourceTables, parent: ParentTable) -> DataFrame:
    """Count null and orphaned keys in all child tables of `parent`, in one shuffle and no join."""
    children = FOREIGN_KEYS[parent]
    parent_df = (
        code_list_entries(tables, parent.code_list)
        if parent.code_list
        else tables[parent.table]
    )
    keys = parent_df.selectExpr("id AS key", "0 AS side")
    for side, (child, column) in enumerate(children.items(), start=1):
        keys = keys.union(tables[child].select(column, F.lit(side)))
    key_counts = keys.groupBy("key").agg(
        *(F.expr(f"count_if(side = {side})") for side in range(len(children) + 1))
    )

    is_null = F.isnull("key")
    is_orphan = F.expr("key IS NOT NULL AND parents = 0")
    findings = [
        F.struct(
            F.lit(child).alias("child_table"),
            F.lit(column).alias("child_column"),
            integer_sum(child).alias("row_count"),
            integer_sum(child, where=is_null).alias("null_rows"),
            integer_sum(child, where=is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan & (F.col(child) > 0)).alias("orphan_keys"),
        )
        for child, column in children.items()
    ]
    stats = key_counts.toDF("key", "parents", *children).agg(
        F.array(*findings).alias("findings")
    )
    return stats.select(F.inline("findings"))
