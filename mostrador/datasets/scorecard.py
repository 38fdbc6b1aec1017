"""Channel scorecard: metrics for every time grain and product hierarchy level in one table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.datasets.dataset import Dataset
from mostrador.functions.dates import month_index
from mostrador.functions.measures import growth_rate, safe_divide
from mostrador.operators.series import by_periods
from mostrador.plans.channels import ONLINE
from mostrador.plans.lines import line_totals, with_product
from mostrador.plans.sale_lines import dated_lines
from mostrador.plans.sales import avg_ticket
from mostrador.session import stage
from mostrador.sources.schemas import (
    CODE_LISTS,
    CUSTOMERS,
    PRODUCTS,
    SALES,
    SEGMENT_RULES,
    STAGING_LINES,
    SUB_SALES,
)
from mostrador.sources.tables import SourceTables

SOURCES = (
    STAGING_LINES,
    SUB_SALES,
    SALES,
    CUSTOMERS,
    SEGMENT_RULES,
    PRODUCTS,
    CODE_LISTS,
)
PERIODS_PER_YEAR = {"week": 52, "month": 12, "year": 1}
PERIOD_KEYS = ["grain", "period_start"]
ROLLUP_LEVELS = ["division", "idcatalogo"]


def online_scorecard_refresh(
    spark: SparkSession, source: str, target: str | None = None, channel: str = ONLINE
) -> DataFrame:
    """Publish online revenue, average ticket, share and growth by week, month and year.

    `depth` is 0 for period totals, 1 for divisions and 2 for products. Prior-period comparisons are
    null if the group had no lines in that period. Each `channel` is published to a separate table.
    """
    name = "online_scorecard" if channel == ONLINE else f"{channel}_scorecard"
    dataset = Dataset(name, SOURCES, lambda tables: scorecard(tables, channel))
    return dataset.refresh(spark, source, target)


def scorecard(tables: SourceTables, channel: str) -> DataFrame:
    lines = with_product(dated_lines(tables, channel=channel), tables)
    lines_by_period = by_periods(lines, "fecha_venta", list(PERIODS_PER_YEAR))
    totals = line_totals(
        lines_by_period, [*PERIOD_KEYS, *ROLLUP_LEVELS], subtotals=len(ROLLUP_LEVELS)
    )
    totals = stage(totals.withColumn("depth", F.col("depth") - len(PERIOD_KEYS)))
    # Small enough to broadcast: one row per week, month and year of sales history.
    period_totals = F.broadcast(
        totals.filter("depth = 0").selectExpr(*PERIOD_KEYS, "amount AS whole")
    )
    year_ago_amounts = [
        F.when(F.col("grain") == grain, _lag_by_periods("amount", offset))
        for grain, offset in PERIODS_PER_YEAR.items()
    ]
    return (
        totals.join(period_totals, PERIOD_KEYS)
        .select(
            *PERIOD_KEYS, "depth", *ROLLUP_LEVELS, "amount", "units", "orders", "whole"
        )
        .select("*", avg_ticket("amount"))
        .withColumns(
            {
                "share": safe_divide("amount", "whole"),
                "previous_amount": _lag_by_periods("amount", 1),
                "previous_ticket": _lag_by_periods("avg_ticket", 1),
                "year_ago_amount": F.coalesce(*year_ago_amounts),
            }
        )
        .withColumn("growth", growth_rate("amount", "previous_amount"))
        .drop("whole")
    )


def _lag_by_periods(value_col: str, offset: int) -> Column:
    """Return the group's value exactly `offset` periods earlier at its grain, or null if absent."""
    period_index = (
        F.when(F.col("grain") == "week", F.floor(F.unix_date("period_start") / 7))
        .when(F.col("grain") == "month", month_index("period_start"))
        .otherwise(F.year("period_start"))
    )
    window = Window.partitionBy("grain", "depth", *ROLLUP_LEVELS).orderBy(period_index)
    return F.max(value_col).over(window.rangeBetween(-offset, -offset))
