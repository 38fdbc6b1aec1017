"""Replace the warehouse tables that a dashboard tool reads.

A load writes to a staging table, validates its row count, and then atomically swaps it with the
live table. Readers never see an empty or partially written table, and a failure keeps the old rows.
"""

import os
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.session import map_concurrently
from mostrador.sinks.published import PublishedTable

AUDIT_TABLE = "warehouse_audit"
REPLACED, FAILED = "replaced", "failed"


class WarehouseError(RuntimeError):
    """Some warehouse tables could not be replaced and still contain their previous rows."""


class _ConnectorLoad:
    """A load through a Spark connector, whose `table_option` names the table to read or write."""

    connector: str
    table_option: str

    def __init__(self, spark: SparkSession, options: Mapping[str, str], table: str):
        self.spark = spark
        self.options = options
        self.live = table
        self.side = f"{table}_incoming"

    def fill(self, df: DataFrame) -> None:
        self._overwrite(df, self.side)

    def _overwrite(self, df: DataFrame, table: str) -> None:
        options = {**self.options, self.table_option: table}
        df.write.format(self.connector).options(**options).mode("overwrite").save()

    def _read(self, table: str) -> DataFrame:
        options = {**self.options, self.table_option: table}
        return self.spark.read.format(self.connector).options(**options).load()


class _BigQueryLoad(_ConnectorLoad):
    """A BigQuery load, in which the connector overwrites a table in a single atomic job."""

    connector, table_option = "bigquery", "table"

    def count(self) -> int:
        return self._read(self.side).count()

    def swap(self) -> None:
        self._overwrite(self._read(self.side), self.live)


class _JdbcLoad(_ConnectorLoad):
    """A JDBC load that swaps tables by renaming, leaving the previous rows in the staging table."""

    connector, table_option = "jdbc", "dbtable"

    def count(self) -> int:
        return self._read(
            f"(SELECT COUNT(*) AS stored_rows FROM {self.side}) counted"
        ).first()[0]

    def swap(self) -> None:
        jvm = self.spark._jvm
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        connection = jvm.java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )
        try:
            renames = self._renames(connection)
            connection.setAutoCommit(False)
            for statement in rename_statements(self.options["url"], renames):
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            if not connection.getAutoCommit():
                connection.rollback()
            connection.close()

    def _renames(self, connection) -> list[tuple[str, str]]:
        table_exists_query = f"SELECT 1 FROM {self.live} WHERE 1 = 0"
        try:
            connection.createStatement().executeQuery(table_exists_query).close()
        except Py4JJavaError:
            return [(self.side, self.live)]
        temp_table = f"{self.live}_outgoing"
        return [
            (self.live, temp_table),
            (self.side, self.live),
            (temp_table, self.side),
        ]


class _CatalogLoad:
    """A Spark catalog load. The live table is a view, repointed to a new table under `path`."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str], table: str):
        self.spark = spark
        self.live = table
        self.side = f"{table}_{uuid.uuid4().hex}"
        self.options = {**options, "path": f"{options['path'].rstrip('/')}/{self.side}"}

    def fill(self, df: DataFrame) -> None:
        df.write.saveAsTable(self.side, **self.options)

    def count(self) -> int:
        return self.spark.table(self.side).count()

    def swap(self) -> None:
        command = "ALTER" if self.spark.catalog.tableExists(self.live) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.live} AS SELECT * FROM {self.side}")

        # Old staging tables are external, so dropping them keeps their files for active readers.
        namespace, dot, name = self.live.rpartition(".")
        for table in self.spark.catalog.listTables(namespace or None, f"{name}_*"):
            is_staging = re.fullmatch(
                f"{name}_[0-9a-f]{{32}}", table.name, re.IGNORECASE
            )
            if is_staging and not self.side.endswith(table.name[-32:]):
                self.spark.sql(f"DROP TABLE {namespace}{dot}{table.name}")


CONNECTORS = {"bigquery": _BigQueryLoad, "jdbc": _JdbcLoad, "catalog": _CatalogLoad}


@dataclass(frozen=True)
class Warehouse:
    """Warehouse connection configuration, from the `[warehouse]` section of the settings.

    `options` are passed to the Spark `connector` unchanged, and `secret_options` maps additional
    options to the environment variables that hold their values. A dataset's table name is
    `prefix`, such as "project.dataset.", plus its entry in `names` (default: the dataset name).
    """

    connector: str
    prefix: str = ""
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    secret_options: Mapping[str, str] = field(default_factory=dict)
    names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.connector not in CONNECTORS:
            raise ValueError(f"choose a connector from {list(CONNECTORS)}")

    def table_of(self, dataset: str) -> str:
        return self.prefix + self.names.get(dataset, dataset)

    def replace(self, df: DataFrame, dataset: str, row_count: int | None = None) -> int:
        """Overwrite a dataset's warehouse table with `df` and return the row count.

        The staged count is validated against `row_count`; if omitted, `df` is re-read to count it.
        """
        secrets = {
            option: os.environ[env_var]
            for option, env_var in self.secret_options.items()
        }
        options = {**self.options, **secrets}
        load = CONNECTORS[self.connector](
            df.sparkSession, options, self.table_of(dataset)
        )
        load.fill(df)
        # JDBC tasks commit independently, so a task retried after its commit writes duplicates.
        actual = load.count()
        expected = df.count() if row_count is None else row_count
        if actual != expected:
            raise WarehouseError(
                f"{load.side} holds {actual} rows instead of {expected}"
            )
        load.swap()
        return actual


def load_warehouse(
    spark: SparkSession, target: str, warehouse: Warehouse, tables: Sequence[str]
) -> DataFrame:
    """Replace warehouse tables with the published tables of the same names and return row counts.

    Nothing is written unless all of them are published.
    """
    datasets, row_counts = {}, {}
    for name in tables:
        datasets[name], row_counts[name] = PublishedTable(
            spark, target, name
        ).read_counted()
    return replace_tables(spark, target, warehouse, datasets, row_counts)


def replace_tables(
    spark: SparkSession,
    target: str,
    warehouse: Warehouse,
    datasets: Mapping[str, DataFrame],
    row_counts: Mapping[str, int | None] | None = None,
) -> DataFrame:
    """Load the datasets concurrently and append each outcome to the `warehouse_audit` table.

    If any load fails, `WarehouseError` is raised after all have finished and been recorded. A
    dataset whose count is given in `row_counts` is read only once.
    """
    failures: dict[str, Exception] = {}

    def load_dataset(dataset: str) -> Column:
        expected = (row_counts or {}).get(dataset)
        try:
            outcome, row_count = REPLACED, warehouse.replace(
                datasets[dataset], dataset, expected
            )
        except Exception as error:
            outcome, row_count, failures[dataset] = FAILED, 0, error
        return F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(warehouse.table_of(dataset)).alias("warehouse_table"),
            F.lit(outcome).alias("outcome"),
            F.lit(row_count).cast("bigint").alias("rows_loaded"),
            F.lit(datetime.now(UTC)).alias("finished_at"),
        )

    audit_records = F.array(*map_concurrently(spark, load_dataset, datasets))
    audit_table = PublishedTable(spark, target, AUDIT_TABLE)
    audit_table.append(spark.range(1, numPartitions=1).select(F.inline(audit_records)))
    if failures:
        cause = next(iter(failures.values()))
        raise WarehouseError(
            f"could not replace {', '.join(sorted(failures))}"
        ) from cause
    return audit_table.read_last_load().select("dataset", "rows_loaded")


def rename_statements(url: str, renames: Sequence[tuple[str, str]]) -> list[str]:
    """Build SQL statements that rename tables atomically when run in a transaction.

    MySQL implicitly commits after each rename statement, but accepts all renames in a single one.
    """
    dialect = url.split(":")[1]
    if dialect in ("mysql", "mariadb"):
        return ["RENAME TABLE " + ", ".join(f"{old} TO {new}" for old, new in renames)]
    template = (
        "RENAME TABLE {} TO {}" if dialect == "derby" else "ALTER TABLE {} RENAME TO {}"
    )
    return [template.format(old, new.rpartition(".")[2]) for old, new in renames]
