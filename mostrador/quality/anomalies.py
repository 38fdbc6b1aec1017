"""Detection of daily sales anomalies, such as those caused by campaigns, outages or bad loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions.measures import safe_divide
from mostrador.plans.sales import daily_channel_series
from mostrador.sources.tables import SourceTables


def daily_sales_anomalies(
    spark: SparkSession, source: str, weeks: int = 8, threshold: float = 3.0
) -> DataFrame:
    """Flag days when a channel's sales deviate sharply from the same weekday in recent weeks.

    `z_score` uses the mean and sample standard deviation of that weekday over the previous `weeks`
    weeks, and is null if the standard deviation is zero. Days with less history are excluded.
    """
    weekday_window = Window.partitionBy("channel", F.weekday("fecha")).orderBy("fecha")
    trailing_window = weekday_window.rowsBetween(-weeks, -1)
    z_score = safe_divide(F.col("sales") - F.col("expected"), "deviation")
    return (
        daily_channel_series(SourceTables(spark, source))
        .withColumns(
            {
                "history_days": F.count("*").over(trailing_window),
                "expected": safe_divide(
                    F.sum("sales").over(trailing_window), F.lit(weeks)
                ),
                "deviation": F.stddev_samp("sales").over(trailing_window),
            }
        )
        .filter(F.col("history_days") == weeks)
        .select(
            "channel",
            "fecha",
            "sales",
            "expected",
            z_score.alias("z_score"),
            F.coalesce(F.abs(z_score) > threshold, F.lit(False)).alias("is_anomaly"),
        )
    )
