"""Sales channel assignment using prioritized rules on branch and account code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.operators.joins import lookup
from mostrador.operators.salting import HotKeys
from mostrador.operators.selection import first_per_key
from mostrador.session import run_concurrently, stage
from mostrador.sources.schemas import CUSTOMERS, SALES, SEGMENT_RULES
from mostrador.sources.tables import SourceTables

# Labels for the online channel and for accounts that match no rule.
ONLINE = "ecommerce"
DISTRIBUTOR = "distribuidor"


def highest_priority_rules(tables: SourceTables) -> DataFrame:
    """Return the lowest-`prioridad` rule and `rules_matched` per `codigo` and `idsucursal`."""
    match_count = F.count("*").alias("rules_matched")
    return first_per_key(
        tables[SEGMENT_RULES], ["codigo", "idsucursal"], ["prioridad"], match_count
    )


def with_segment(rows: DataFrame, tables: SourceTables) -> DataFrame:
    """Add `segment`, `prioridad` and `rules_matched` to rows with `codigo` and `idsucursal`."""
    joined = lookup(rows, highest_priority_rules(tables), "codigo", "idsucursal")
    return joined.withColumns(
        {
            "segment": F.coalesce("etiqueta", F.lit(DISTRIBUTOR)),
            "rules_matched": F.coalesce("rules_matched", F.lit(0)),
        }
    ).drop("etiqueta")


def matched_accounts(tables: SourceTables) -> DataFrame:
    """Return the `idcliente` and `idsucursal` pairs that match a rule, with their `channel`.

    These are normally a handful of house accounts, but account codes are not unique, so their
    number is unbounded. Staging gives the planner their size, so it can broadcast them when they
    are small and avoid shuffling the sales.
    """
    accounts = tables[CUSTOMERS].join(highest_priority_rules(tables), "codigo")
    return stage(
        accounts.selectExpr("id AS idcliente", "idsucursal", "etiqueta AS channel")
    )


def hot_customers(tables: SourceTables) -> HotKeys:
    """Return the hot customer keys in the sales table, such as the online account."""
    return tables.hot_keys(SALES, "idcliente_full")


def with_channel(sales: DataFrame, tables: SourceTables) -> DataFrame:
    """Add `channel` to rows with `idcliente` and `idsucursal`."""
    accounts, hot_keys = run_concurrently(
        tables.spark, lambda: matched_accounts(tables), lambda: hot_customers(tables)
    )
    joined = lookup(sales, accounts, "idcliente", "idsucursal", hot=hot_keys)
    return joined.withColumn("channel", F.coalesce("channel", F.lit(DISTRIBUTOR)))


def filter_by_channel(
    sales: DataFrame, tables: SourceTables, channel: str | None
) -> DataFrame:
    """Filter sales to `channel`, or return all rows if it is None."""
    if channel is None:
        return sales
    return (
        with_channel(sales, tables).filter(F.col("channel") == channel).drop("channel")
    )
