"""Scheduled refresh: a resumable, audited run that publishes the datasets."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.datasets.active_sales import ACTIVE_SALES
from mostrador.datasets.calendars import COMMERCIAL_CALENDAR
from mostrador.datasets.customer_view import CUSTOMER_VIEW
from mostrador.datasets.dataset import Dataset
from mostrador.datasets.first_purchase import FIRST_PURCHASE
from mostrador.datasets.retail_detail import RETAIL_DETAIL
from mostrador.datasets.sales_model import SALES_MODEL
from mostrador.session import map_concurrently
from mostrador.settings import ACTIVE_YEARS, DETAIL_AFTER
from mostrador.sinks.published import LoadManifest, PublishedTable, resolve_target
from mostrador.sinks.warehouse import Warehouse, load_warehouse
from mostrador.sources.schemas import KEYS
from mostrador.sources.tables import SourceTables

SCHEDULED_DATASETS = (
    COMMERCIAL_CALENDAR,
    RETAIL_DETAIL,
    ACTIVE_SALES,
    FIRST_PURCHASE,
    CUSTOMER_VIEW,
)
DATASETS = {dataset.name: dataset for dataset in (*SCHEDULED_DATASETS, SALES_MODEL)}
AUDIT_TABLE = "refresh_audit"


def scheduled_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    datasets: Sequence[str] = (),
    active_years: Sequence[int] = ACTIVE_YEARS,
    detail_after: date = DETAIL_AFTER,
    run_id: str | None = None,
    check_keys: bool = False,
) -> DataFrame:
    """Publish the five scheduled datasets, or the named ones, and return their loaded row counts.

    All source schemas are validated before anything is written. `check_keys` also validates key
    uniqueness, at the cost of one scan per source. Loads run concurrently; if one fails, the run
    fails after the others have finished.

    A run completes by appending its loads to `refresh_audit`. Restarting an incomplete run resumes
    it: datasets already loaded for the same periods are skipped unless their sources have changed.
    A scheduler may pass its own `run_id`, such as the run date, in which case datasets already
    loaded under that ID are skipped even if their sources have changed.
    """
    selected_datasets = _select_datasets(datasets) if datasets else SCHEDULED_DATASETS
    period_args = get_period_arguments(active_years, detail_after)
    return refresh(
        SourceTables(spark, source),
        target,
        selected_datasets,
        period_args,
        run_id,
        check_keys,
    )


def warehouse_replace(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    target: str | None = None,
    active_years: Sequence[int] = ACTIVE_YEARS,
    detail_after: date = DETAIL_AFTER,
) -> DataFrame:
    """Run the scheduled refresh, then replace the five datasets in the warehouse."""
    target = resolve_target(spark, target)
    scheduled_refresh(spark, source, target, (), active_years, detail_after)
    return load_warehouse(
        spark, target, warehouse, [dataset.name for dataset in SCHEDULED_DATASETS]
    )


def get_period_arguments(
    active_years: Sequence[int] = ACTIVE_YEARS, detail_after: date = DETAIL_AFTER
) -> dict[Dataset, dict]:
    """Map each dataset to the period keyword arguments that its plan accepts."""
    return {dataset: {} for dataset in DATASETS.values()} | {
        RETAIL_DETAIL: {"detail_after": detail_after},
        ACTIVE_SALES: {"active_years": sorted(active_years)},
        SALES_MODEL: {"active_years": sorted(active_years)},
    }


def refresh(
    tables: SourceTables,
    target: str | None,
    datasets: Sequence[Dataset],
    period_args: Mapping[Dataset, dict],
    run_id: str | None = None,
    check_keys: bool = False,
) -> DataFrame:
    """Run the steps of `scheduled_refresh` against an existing `SourceTables` instance."""
    spark = tables.spark
    sources = {name for dataset in datasets for name in dataset.sources}
    tables.check(sources)
    if check_keys:
        tables.check_keys(sources & KEYS.keys())

    target = resolve_target(spark, target)
    audit_table = PublishedTable(spark, target, AUDIT_TABLE)
    resolved_run_id = str(run_id or _get_pending_run_id(audit_table))

    def load_dataset(dataset: Dataset) -> LoadManifest:
        dataset_args = period_args[dataset]
        source_token = tables.source if run_id else tables.state(dataset.sources)
        load_id = " ".join(
            map(str, [resolved_run_id, source_token, *dataset_args.values()])
        )
        return dataset.load(tables, target, load_id, **dataset_args)

    manifests = map_concurrently(spark, load_dataset, datasets)
    records = F.array(
        *(_build_audit_record(resolved_run_id, manifest) for manifest in manifests)
    )
    audit_df = spark.range(1, numPartitions=1).select(F.inline(records))
    audit_table.append(
        audit_df,
        " ".join(f"{manifest.table}:{manifest.version}" for manifest in manifests),
    )
    return audit_table.read_last_load().select("dataset", "rows_loaded")


def _select_datasets(names: Sequence[str]) -> list[Dataset]:
    unknown = sorted(set(names) - DATASETS.keys())
    if unknown:
        raise ValueError(f"unknown datasets {unknown}; choose from {list(DATASETS)}")
    return [dataset for name, dataset in DATASETS.items() if name in names]


def _get_pending_run_id(audit_table: PublishedTable) -> str:
    latest_manifest = audit_table.current()
    return f"run-{latest_manifest.version + 1 if latest_manifest else 1}"


def _build_audit_record(run_id: str, manifest: LoadManifest) -> Column:
    return F.struct(
        F.lit(run_id).alias("run_id"),
        F.lit(manifest.table).alias("dataset"),
        F.lit(manifest.rows_loaded).cast("bigint").alias("rows_loaded"),
        F.lit(manifest.finished_at).cast("timestamp").alias("finished_at"),
    )
