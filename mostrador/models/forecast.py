"""A seasonal forecast of weekly sales."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions.measures import (
    to_money,
    money_sum,
    zero_if_null,
    safe_divide,
    share_of_total,
)
from mostrador.plans.sales import all_sales, daily_channel_totals
from mostrador.session import checkpoint
from mostrador.settings import FORECAST_START
from mostrador.sources.tables import SourceTables

WEEKS = 13
DAYS = 7 * WEEKS

# Prior strengths, in orders, that shrink each date's effect towards the season's, and the season's
# towards 1. They prevent overfitting when the history is sparse.
DATE_PRIOR = 20
SEASON_PRIOR = 300


def weekly_sales_forecast(
    spark: SparkSession, source: str, forecast_start: date = FORECAST_START
) -> DataFrame:
    """Forecast each channel's sales for thirteen weeks starting on a Monday, alongside actuals.

    `baseline` is the channel's weekly mean over the previous thirteen weeks. The forecast scales it
    by a seasonal index estimated from the same dates in earlier years. Both use only sales before
    `forecast_start`.
    """
    tables = SourceTables(spark, source)
    daily_totals = checkpoint(
        daily_channel_totals(all_sales(tables), tables).withColumn(
            "day_no", F.datediff("fecha", F.lit(forecast_start))
        )
    )
    training_df = daily_totals.filter("day_no < 0")
    recent_sales = money_sum("sales", where=F.col("day_no") >= -DAYS)
    actuals = daily_totals.groupBy("channel", _week_no()).agg(
        F.sum("sales").alias("actual")
    )
    return (
        training_df.groupBy("channel")
        .agg(safe_divide(recent_sales, F.lit(WEEKS)).alias("baseline"))
        .withColumn("week_no", F.explode(F.sequence(F.lit(0), F.lit(WEEKS - 1))))
        .join(_compute_seasonal_index(training_df, forecast_start), "week_no")
        .join(actuals, ["channel", "week_no"], "left")
        .select(
            "channel",
            F.date_add(F.lit(forecast_start), F.col("week_no") * 7).alias("week_start"),
            to_money("actual").alias("actual"),
            "baseline",
            F.greatest(F.col("baseline") * F.col("index"), F.lit(0.0)).alias(
                "forecast"
            ),
        )
    )


def _compute_seasonal_index(training_df: DataFrame, forecast_start: date) -> DataFrame:
    """Compute the expected orders per forecast `week_no`, as a multiple of a baseline week's.

    The index uses order counts across all channels, which vary far less than sales amounts.
    Campaigns fall on fixed dates while weekdays shift from year to year, so the date and weekday
    effects are estimated separately, at daily grain.
    """
    is_past = F.col("day_no") < 0
    calendar_date = F.date_add(F.lit(forecast_start), F.col("day_no"))
    years_back = F.round(-F.col("day_no") / 365.25).cast("int")
    daily_orders = (
        training_df.agg(
            F.sequence(F.min(_week_no()) * 7, F.lit(DAYS - 1)).alias("days")
        )
        .select(F.explode("days").alias("day_no"))
        .join(
            training_df.groupBy("day_no").agg(F.sum("orders").alias("orders")),
            "day_no",
            "left",
        )
        .select(
            "day_no",
            _week_no(),
            F.when(is_past, zero_if_null("orders")).alias("orders"),
            years_back.alias("years_back"),
            F.datediff(
                calendar_date, F.add_months(F.lit(forecast_start), -12 * years_back)
            ).alias("date_no"),
        )
    )

    year_window = Window.partitionBy("years_back")
    date_window = Window.partitionBy("date_no")
    weekday_mean = F.avg("orders").over(Window.partitionBy(F.pmod("day_no", 7)))
    baseline_orders = F.when(F.col("date_no").between(-DAYS, -1), F.col("orders"))
    level = F.when(
        F.count(baseline_orders).over(year_window) == DAYS,
        F.avg(baseline_orders).over(year_window),
    )
    is_valid_history = is_past & (F.col("level") > 0)
    forecast_days = (
        daily_orders.withColumns({"weekday": weekday_mean, "level": level})
        .withColumn("weekday", 7 * share_of_total("weekday", "week_no"))
        .withColumns(
            {
                "seen": F.sum(F.when(is_valid_history, F.col("orders"))).over(
                    date_window
                ),
                "usual": F.sum(
                    F.when(is_valid_history, F.expr("level * weekday"))
                ).over(date_window),
            }
        )
        .filter(~is_past)
        .fillna(0, ["seen", "usual"])
    )
    observed, expected = (F.sum(name).over(year_window) for name in ("seen", "usual"))
    season_effect = (observed + SEASON_PRIOR) / (expected + SEASON_PRIOR)
    date_effect = (F.col("seen") + DATE_PRIOR * season_effect) / (
        F.col("usual") + DATE_PRIOR
    )
    # Round for determinism: the low bits of a floating-point sum depend on summation order.
    return (
        forecast_days.withColumn("index", date_effect * F.col("weekday"))
        .groupBy("week_no")
        .agg(F.round(F.avg("index"), 6).alias("index"))
    )


def _week_no() -> Column:
    return F.floor(F.col("day_no") / 7).cast("int").alias("week_no")
