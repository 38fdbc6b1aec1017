"""Operations on time series that are already aggregated by period.

Their size is bounded by the number of periods, regardless of sales volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.dates import month_index, period_start
from mostrador.functions.measures import integer_sum
from mostrador.session import checkpoint


def fill_missing_days(
    daily: DataFrame, day: str, series_keys: Sequence[str] = ()
) -> DataFrame:
    """Fill date gaps so that every series has a row for each day of the overall date range.

    `series_keys` are the low-cardinality columns that identify a series. All other columns are
    measures and are zero-filled on the added days.
    """
    daily = checkpoint(daily)
    measures = [
        field for field in daily.schema if field.name not in (day, *series_keys)
    ]
    days_and_series = daily.agg(
        F.sequence(F.min(day), F.max(day)).alias("_days"),
        F.collect_set(F.struct(*series_keys)).alias("_series"),
    )
    date_spine = days_and_series.select(
        "_days", F.explode("_series").alias("_labels")
    ).select("_labels.*", F.explode("_days").alias(day))
    return (
        daily.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*series_keys, day)
        .agg(
            *(
                integer_sum(field.name).cast(field.dataType).alias(field.name)
                for field in measures
            )
        )
    )


def by_periods(rows: DataFrame, day: str, grains: Sequence[str]) -> DataFrame:
    """Explode each row into one row per grain, adding `grain` and the `period_start` of its day."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), period_start(day, grain).alias("period_start")
        )
        for grain in grains
    ]
    return rows.select("*", F.inline(F.array(*periods)))


def lag_months(
    value_col: str, months: int, period_col: str, series_keys: Sequence[str] = ()
) -> Column:
    """Return the value of the period starting exactly `months` earlier, or null if it is missing.

    Unlike `lag`, this never returns an older period when the series has a gap.
    """
    window = (
        Window.partitionBy(*series_keys)
        .orderBy(month_index(period_col))
        .rangeBetween(-months, -months)
    )
    return F.max(value_col).over(window)
