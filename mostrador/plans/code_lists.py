"""Name lookups on small reference tables: divisions, customer types, geography and managers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.functions.text import full_name
from mostrador.operators.joins import lookup
from mostrador.sources.schemas import CODE_LISTS, MANAGERS
from mostrador.sources.tables import SourceTables

MANAGER_ROLES = ("director", "ejecutivo", "coordinador")


def code_list_entries(tables: SourceTables, code_list: str) -> DataFrame:
    """Return the entries of a code list, with their `id` and `nombre`."""
    return tables[CODE_LISTS].filter(F.col("lista") == code_list)


def with_list_name(
    rows: DataFrame, tables: SourceTables, code_list: str, key: str, name: str
) -> DataFrame:
    """Add column `name` with the `code_list` label for the ID in column `key`, null if unknown."""
    entries = code_list_entries(tables, code_list).selectExpr(
        f"id AS {key}", f"nombre AS {name}"
    )
    return lookup(rows, entries, key)


def managers(tables: SourceTables, role: str) -> DataFrame:
    """Return the managers with a given role as `id<role>`, `<role>` (full name) and `idsucursal`."""
    managers_df = tables[MANAGERS].filter(F.col("rol") == role)
    return managers_df.select(
        F.col("id").alias(f"id{role}"), full_name().alias(role), "idsucursal"
    )


def with_manager_name(rows: DataFrame, tables: SourceTables, role: str) -> DataFrame:
    """Add column `<role>` with the name of the manager in `id<role>`, regardless of branch."""
    return lookup(rows, managers(tables, role).drop("idsucursal"), f"id{role}")
