"""Ad hoc dashboard queries over the published datasets."""

from calendar import monthrange
from collections.abc import Collection, Mapping, Sequence
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.datasets.active_sales import ACTIVE_SALES
from mostrador.datasets.calendars import COMMERCIAL_CALENDAR
from mostrador.datasets.customer_view import CUSTOMER_VIEW
from mostrador.datasets.dataset import REFRESH, YEAR_COLUMN, Dataset
from mostrador.datasets.refresh import DATASETS, get_period_arguments
from mostrador.datasets.retail_detail import RETAIL_DETAIL
from mostrador.datasets.sales_model import SALES_MODEL
from mostrador.functions.dates import month_start, period_start
from mostrador.functions.measures import money_sum, safe_divide, integer_sum
from mostrador.operators.joins import checked_lookup, skewed_lookup
from mostrador.operators.salting import hot_keys
from mostrador.operators.subtotals import rollup_with_depth
from mostrador.plans.customers import CUSTOMER_BRANCH
from mostrador.session import map_concurrently
from mostrador.settings import ACTIVE_YEARS, DETAIL_AFTER
from mostrador.sinks.published import resolve_target
from mostrador.sources.tables import SourceTables

# Fields available for filtering and drill-down, keyed by the dataset that provides them.
DIMENSIONS = {
    SALES_MODEL: (
        YEAR_COLUMN,
        "month_start",
        "week_start",
        "fecha",
        "anio_comercial",
        "mes_comercial",
        "semana_comercial",
        "idsucursal",
        "idcliente",
        "channel",
        "is_first_purchase",
    ),
    COMMERCIAL_CALENDAR: ("trimestre_comercial", "dia_habil", "campania"),
    CUSTOMER_VIEW: (
        "tipo",
        "pais",
        "estado",
        "municipio",
        "regioncomercial",
        "zona_comercial",
        "director",
        "ejecutivo",
        "coordinador",
    ),
    RETAIL_DETAIL: (
        "division",
        "idcatalogo",
        "nombre_producto",
        "id_salon",
        "idpromocion",
        "idoferta",
    ),
}

# Distributor prices exist only at sale grain; units and buyers exist only at line grain.
SALE_MEASURES = ("sales", "avg_ticket")
LINE_MEASURES = ("units", "buyers")
MEASURES = (
    *SALE_MEASURES,
    *LINE_MEASURES,
    "amount",
    "public_ticket",
    "orders",
    "customers",
)

YEAR_FIELDS = (YEAR_COLUMN, "anio_comercial")
DAY_FIELDS = ("fecha", "week_start", "month_start")


def dashboard_adhoc_query(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    levels: Sequence[str] = (YEAR_COLUMN, "channel", "division"),
    measures: Sequence[str] = ("amount", "units", "orders", "public_ticket"),
    filters: Mapping[str, Any] | None = None,
    active_years: Sequence[int] | None = None,
    detail_after: date | None = None,
) -> DataFrame:
    """Apply `filters` and aggregate `measures` by `levels`, with a subtotal at every `depth`.

    A filter is a value, a list of values (None matches null), or an inclusive range given as a
    mapping with `from`, `to` or both. Only the required datasets are read, so line items are
    scanned only if the query uses them. Required datasets missing from `target` are first
    published from `source`, and the sales model is reloaded if it predates the latest refresh.

    `active_years` and `detail_after` set the periods for these loads and default to those of the
    last refresh. Results are limited to the dates covered by all required datasets. A filter on
    any other period raises ValueError, since an empty result could be mistaken for "no sales".
    """
    filters = filters or {}
    fields = {*levels, *filters}
    is_line_grain = bool(fields & set(DIMENSIONS[RETAIL_DETAIL]))
    _validate_view(fields, measures, is_line_grain)
    required = {
        SALES_MODEL,
        *(dataset for dataset, names in DIMENSIONS.items() if fields & set(names)),
    }
    if set(measures) & set(LINE_MEASURES):
        required.add(RETAIL_DETAIL)

    target = resolve_target(spark, target)
    _refresh_if_stale(
        SourceTables(spark, source), target, required, active_years, detail_after
    )
    tables = {dataset: dataset.table(spark, target) for dataset in required}
    metadata = {
        name: value
        for table in tables.values()
        for name, value in table.marks().items()
    }
    start_date = date(min(metadata["active_years"]), 1, 1)
    if "detail_after" in metadata:
        start_date = max(
            start_date, date.fromisoformat(metadata["detail_after"]) + timedelta(days=1)
        )
    facts = _load_facts(
        {dataset: table.read() for dataset, table in tables.items()},
        is_line_grain,
        filters,
    )
    facts = facts.filter(F.col("fecha") >= start_date)
    for name, filter_value in filters.items():
        facts = facts.filter(_build_filter_condition(F.col(name), filter_value))
        if name in YEAR_FIELDS + DAY_FIELDS:
            _validate_period(name, filter_value, metadata["active_years"], start_date)
    measure_exprs = _build_measure_expressions(
        one_row_per_sale=RETAIL_DETAIL not in required
    )
    return rollup_with_depth(
        facts, levels, *(measure_exprs[name].alias(name) for name in measures)
    )


def _validate_view(
    fields: set[str], measures: Sequence[str], is_line_grain: bool
) -> None:
    supported = {name for names in DIMENSIONS.values() for name in names}
    if unknown := sorted(fields - supported):
        raise ValueError(f"unknown fields {unknown}; choose from {sorted(supported)}")
    if not measures or set(measures) - set(MEASURES):
        raise ValueError(
            f"choose one or more measures from {MEASURES}, not {list(measures)}"
        )
    if is_line_grain and set(measures) & set(SALE_MEASURES):
        raise ValueError(
            "sales at distributor price cannot be split by product, salon or deal; "
            "use amount and public_ticket, which are at public price"
        )


def _validate_period(
    field: str, filter_value: Any, years: Sequence[int], start_date: date
) -> None:
    def to_date_range(value: Any) -> tuple[date, date]:
        if field in YEAR_FIELDS:
            return date(int(value), 1, 1), date(int(value), 12, 31)
        start = date.fromisoformat(str(value)[:10])
        period_days = {
            "week_start": 7,
            "month_start": monthrange(start.year, start.month)[1],
        }
        return start, start + timedelta(days=period_days.get(field, 1) - 1)

    values = (
        filter_value.values()
        if isinstance(filter_value, Mapping)
        else _to_list(filter_value)
    )
    date_ranges = sorted(to_date_range(value) for value in values if value is not None)
    if isinstance(filter_value, Mapping):
        intervening_years = range(date_ranges[0][1].year + 1, date_ranges[-1][0].year)
        date_ranges += [
            (date(year, 1, 1), date(year, 12, 31)) for year in intervening_years
        ]
    for start, end in date_ranges:
        if end < start_date or {start.year, end.year}.isdisjoint(years):
            raise ValueError(
                f"{field}: nothing is published for {start} to {end}; this view covers the years "
                f"{list(years)}, from {start_date}"
            )


def _refresh_if_stale(
    tables: SourceTables,
    target: str,
    required: Collection[Dataset],
    active_years: Sequence[int] | None,
    detail_after: date | None,
) -> None:
    loads = {
        dataset: dataset.table(tables.spark, target).current()
        for dataset in DATASETS.values()
    }
    metadata = {dataset: load.marks if load else {} for dataset, load in loads.items()}

    def get_last_refresh(dataset: Dataset) -> str:
        return metadata[dataset].get(REFRESH, "")

    last_active_years = metadata[
        max(ACTIVE_SALES, SALES_MODEL, key=get_last_refresh)
    ].get("active_years")
    years = sorted(active_years or last_active_years or ACTIVE_YEARS)
    missing = {dataset for dataset in required if loads[dataset] is None}
    is_stale = get_last_refresh(SALES_MODEL) < max(map(get_last_refresh, loads))
    if missing or is_stale or metadata[SALES_MODEL].get("active_years") != years:
        period_args = get_period_arguments(years, detail_after or DETAIL_AFTER)
        to_load = {SALES_MODEL, *missing}
        tables.check(name for dataset in to_load for name in dataset.sources)
        map_concurrently(
            tables.spark,
            lambda dataset: dataset.load(tables, target, **period_args[dataset]),
            to_load,
        )


def _load_facts(
    published: Mapping[Dataset, DataFrame],
    is_line_grain: bool,
    filters: Mapping[str, Any],
) -> DataFrame:
    """Build the fact rows to aggregate: sales, line items or both, with sale-level dimensions.

    Filters on the two large tables are applied early so they are pushed down to the scans.
    """

    def apply_filters(df: DataFrame) -> DataFrame:
        for name in filters.keys() & set(df.columns):
            df = df.filter(_build_filter_condition(F.col(name), filters[name]))
        return df

    period_columns = [
        month_start("fecha"),
        period_start("fecha", "week").alias("week_start"),
    ]
    sales = apply_filters(published[SALES_MODEL].select("*", *period_columns))
    if COMMERCIAL_CALENDAR in published:
        calendar_dim = published[COMMERCIAL_CALENDAR].select(
            "fecha", *DIMENSIONS[COMMERCIAL_CALENDAR]
        )
        sales = sales.join(calendar_dim, "fecha", "left")
    if CUSTOMER_VIEW in published:
        customer_dim = published[CUSTOMER_VIEW].select(
            *CUSTOMER_BRANCH, *DIMENSIONS[CUSTOMER_VIEW]
        )
        sales = checked_lookup(
            sales, customer_dim, *CUSTOMER_BRANCH, hot=hot_keys(sales, "idcliente")
        )
    if RETAIL_DETAIL not in published:
        return sales

    sales = sales.drop("importe_precio_publico")
    headers = sales.drop("total_precio_distribuidor")
    detail = published[RETAIL_DETAIL].select(
        "idventa",
        YEAR_COLUMN,
        "cantidad",
        "importe_precio_publico",
        *DIMENSIONS[RETAIL_DETAIL],
    )
    lines = skewed_lookup(
        apply_filters(detail), headers, "idventa", YEAR_COLUMN, how="inner"
    )
    return (
        lines if is_line_grain else lines.unionByName(sales, allowMissingColumns=True)
    )


def _build_filter_condition(column: Column, filter_value: Any) -> Column:
    if isinstance(filter_value, Mapping):
        if not filter_value or filter_value.keys() - {"from", "to"}:
            raise ValueError(
                f"a range has the keys 'from' and 'to', not {list(filter_value)}"
            )
        return column.between(
            filter_value.get("from", column), filter_value.get("to", column)
        )
    values = _to_list(filter_value)
    in_values = column.isin([value for value in values if value is not None])
    return in_values | column.isNull() if None in values else in_values


def _to_list(value: Any) -> list:
    return list(value) if isinstance(value, list | tuple | set) else [value]


def _build_measure_expressions(one_row_per_sale: bool) -> dict[str, Column]:
    sales = money_sum("total_precio_distribuidor")
    amount = money_sum("importe_precio_publico")
    orders = F.count("*") if one_row_per_sale else F.count_distinct("idventa")
    return {
        "sales": sales,
        "avg_ticket": safe_divide(sales, orders),
        "units": integer_sum("cantidad"),
        "buyers": F.count_distinct("id_salon"),
        "amount": amount,
        "public_ticket": safe_divide(amount, orders),
        "orders": orders,
        "customers": F.count_distinct("idcliente"),
    }
