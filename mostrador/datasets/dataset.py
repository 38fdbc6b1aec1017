"""Source validation and full-refresh logic shared by all published datasets."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.sinks.published import LoadManifest, PublishedTable, resolve_target
from mostrador.sources.tables import SourceTables

YEAR_COLUMN = "sale_year"
REFRESH = "refresh"


@dataclass(frozen=True)
class Dataset:
    """A published table built by applying `plan` to the `sources` tables.

    If `dated_by` is set, the table is partitioned by that column's year (`sale_year`), which
    enables partition pruning for year filters. Row order is not guaranteed.
    """

    name: str
    sources: tuple[str, ...]
    plan: Callable[..., DataFrame]
    dated_by: str | None = None

    def table(self, spark: SparkSession, target: str) -> PublishedTable:
        return PublishedTable(
            spark, target, self.name, YEAR_COLUMN if self.dated_by else None
        )

    def load(
        self, tables: SourceTables, target: str, run_id: str | None = None, **periods
    ) -> LoadManifest:
        """Overwrite the published table. On failure, raise and leave the existing table intact.

        The load metadata records `periods` and a `refresh` timestamp. This is the time `tables`
        was opened, so it is the same for all datasets in one refresh.
        """
        tables.check(self.sources)
        df = self.plan(tables, **periods)
        if self.dated_by:
            df = df.withColumn(YEAR_COLUMN, F.year(self.dated_by))
        metadata = {
            name: period.isoformat() if isinstance(period, date) else sorted(period)
            for name, period in periods.items()
        }
        metadata[REFRESH] = tables.opened_at
        return self.table(tables.spark, target).replace(df, run_id, metadata)

    def refresh(
        self, spark: SparkSession, source: str, target: str | None, **periods
    ) -> DataFrame:
        """Refresh only this dataset and return its rows, read back from the published table."""
        target = resolve_target(spark, target)
        self.load(SourceTables(spark, source), target, **periods)
        return self.table(spark, target).read().drop(YEAR_COLUMN)
