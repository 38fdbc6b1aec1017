"""Order-to-cash KPIs: fulfilment, payment delays and outstanding debt."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions.dates import month_start, is_on_or_before_day
from mostrador.functions.measures import money_sum, safe_divide, integer_sum
from mostrador.plans.channels import with_channel
from mostrador.plans.customers import CUSTOMER_BRANCH
from mostrador.plans.sales import all_sales, dated_sales, first_payments, is_paid
from mostrador.settings import AS_OF
from mostrador.sources.schemas import PAYMENTS
from mostrador.sources.tables import SourceTables


def order_progress(spark: SparkSession, source: str) -> DataFrame:
    """Count paid, picked, packed and tax-stamped orders by month and branch.

    The status flags can be inconsistent, so each step is counted independently.
    """
    is_picked, is_packed, is_stamped = (
        F.col(flag).eqNullSafe(1) for flag in ("extraido", "empaquetado", "timbrado")
    )
    return (
        dated_sales(SourceTables(spark, source))
        .groupBy(month_start("fecha_venta"), "idsucursal")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_paid()).alias("paid"),
            F.count_if(is_picked).alias("picked"),
            F.count_if(is_packed).alias("packed"),
            F.count_if(is_stamped).alias("stamped"),
            F.count_if(is_paid() & is_picked & is_packed & is_stamped).alias(
                "completed"
            ),
            F.count_if(is_paid() & ~is_packed).alias("paid_not_packed"),
        )
        .withColumn("completion_rate", safe_divide("completed", "orders"))
    )


def debt_aging(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Aggregate outstanding debt per customer and branch into 30-day aging buckets.

    Balances are taken as stored, and an overpaid sale does not offset the debt of another.
    """
    age_days = F.datediff(F.lit(as_of), F.to_date("fecha_venta"))
    aging_buckets = {
        "debt_0_30": age_days <= 30,
        "debt_31_60": age_days.between(31, 60),
        "debt_61_90": age_days.between(61, 90),
        "debt_over_90": age_days > 90,
        "debt_undated": age_days.isNull(),
    }
    return (
        all_sales(SourceTables(spark, source))
        .filter(F.col("adeudo") > 0)
        .filter(is_on_or_before_day("fecha_venta", as_of) | F.isnull("fecha_venta"))
        .groupBy(CUSTOMER_BRANCH)
        .agg(
            F.count("*").alias("open_orders"),
            money_sum("adeudo").alias("debt"),
            *(
                money_sum("adeudo", where=condition).alias(name)
                for name, condition in aging_buckets.items()
            ),
            F.max(age_days).alias("oldest_age_days"),
        )
    )


def payment_delay(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the days from sale to first authorised payment, by month and channel.

    Percentiles are exact. They are computed from a histogram with one row per delay value, which
    avoids sorting or collecting a month's individual sales.
    """
    tables = SourceTables(spark, source)
    keys = ["month_start", "channel"]
    delay_days = F.datediff(F.to_date("fecha_autorizacion"), F.to_date("fecha_venta"))
    histogram = (
        with_channel(dated_sales(tables), tables)
        .join(first_payments(tables[PAYMENTS]), "idventa", "left")
        .groupBy(month_start("fecha_venta"), "channel", delay_days.alias("delay"))
        .agg(
            F.count("*").alias("orders"),
            F.count("fecha_autorizacion").alias("authorised"),
        )
    )
    group_window = Window.partitionBy(keys)
    cumulative = histogram.withColumns(
        {
            "up_to_here": F.sum("authorised").over(group_window.orderBy("delay")),
            "in_group": F.sum("authorised").over(group_window),
        }
    )

    def delay_percentile(percent: int) -> Column:
        meets_threshold = F.col("up_to_here") * 100 >= F.col("in_group") * percent
        return F.min(F.when(meets_threshold, F.col("delay")))

    return cumulative.groupBy(keys).agg(
        F.sum("orders").alias("orders"),
        F.sum("authorised").alias("authorised"),
        integer_sum("authorised", where=F.col("delay") < 0).alias("prepaid"),
        safe_divide(F.sum(F.expr("delay * authorised")), F.sum("authorised")).alias(
            "mean_delay_days"
        ),
        delay_percentile(50).alias("p50_delay_days"),
        delay_percentile(90).alias("p90_delay_days"),
    )
