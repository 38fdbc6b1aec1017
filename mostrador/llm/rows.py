"""Helpers for passing input columns through an operator without name collisions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrap_rows(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct and add the operator's `working_columns`."""
    aliased_columns = [column.alias(name) for name, column in working_columns.items()]
    return rows.select(F.struct("*").alias("row"), *aliased_columns)


def unwrap_rows(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the columns nested by `wrap_rows`, adding or replacing `result_columns` by name."""
    original_names = rows.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in original_names}
    columns |= {name: column.alias(name) for name, column in result_columns.items()}
    return rows.select(*columns.values())


def hint_shuffle_hash(results: DataFrame) -> DataFrame:
    """Hint a shuffle hash join so that `results` is not broadcast when joined with the texts.

    The table grows with the corpus, and the planner can badly underestimate its size. A hash join
    also avoids sorting the texts.
    """
    return results.hint("shuffle_hash")


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal in a single call, regardless of the number of values."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
