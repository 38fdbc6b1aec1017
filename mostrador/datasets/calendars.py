"""Commercial calendar dataset and a date dimension covering the full sales history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.datasets.dataset import Dataset
from mostrador.functions.dates import iso_weekday
from mostrador.operators.series import fill_missing_days
from mostrador.plans.sales import dated_sales
from mostrador.sources.schemas import CALENDAR
from mostrador.sources.tables import SourceTables

COMMERCIAL_CALENDAR = Dataset(
    "calendar", (CALENDAR,), lambda tables: tables.whole(CALENDAR)
)


def calendar_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish an unchanged copy of the commercial calendar, including any extra source columns."""
    return COMMERCIAL_CALENDAR.refresh(spark, source, target)


def calendar_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Build a date dimension from the first sale to the last, with daily order counts.

    Missing dates are filled to give charts a continuous axis. `in_commercial_calendar` is false
    for dates whose sales do not map to any commercial month.
    """
    tables = SourceTables(spark, source)
    sales_by_date = dated_sales(tables).groupBy(F.to_date("fecha_venta").alias("fecha"))
    date_spine_df = fill_missing_days(
        sales_by_date.agg(F.count("*").alias("orders")), "fecha"
    )
    commercial_dates_df = tables[CALENDAR].select(
        "fecha", F.lit(True).alias("is_listed")
    )
    return date_spine_df.join(commercial_dates_df, "fecha", "left").select(
        "fecha",
        F.year("fecha").alias("cal_year"),
        F.quarter("fecha").alias("cal_quarter"),
        F.month("fecha").alias("cal_month"),
        F.date_part(F.lit("yearofweek"), "fecha").alias("iso_year"),
        F.weekofyear("fecha").alias("iso_week"),
        iso_weekday("fecha"),
        F.col("is_listed").isNotNull().alias("in_commercial_calendar"),
        "orders",
    )
