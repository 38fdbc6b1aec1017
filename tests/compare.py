"""Helpers for comparing job output with reference SQL results from DuckDB."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from mostrador.plain_sql import SQL_FILES, with_definitions
from mostrador.sources.schemas import SCHEMAS

STATEMENTS = {job: file.read_text(encoding="utf-8") for job, file in SQL_FILES.items()}


def run_sql(source: Path | str, statement: str) -> pa.Table:
    """Run a SQL statement against the tables in `source`, with the shared definitions available."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(with_definitions(statement)))


def sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by non-double columns first and with nulls last."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: table.field(i).type == pa.float64()
    )
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and with a float tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(sorted_tuples(actual), sorted_tuples(expected), strict=True):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_statement(df: DataFrame, source: Path | str, job: str) -> None:
    assert_same_rows(df, run_sql(source, STATEMENTS[job]))


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    partition_sizes = Counter(
        df.selectExpr("*", "spark_partition_id()").toArrow().columns[-1].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
