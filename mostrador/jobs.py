"""Registry of jobs that can be run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from mostrador.customers import directory, first_purchases, lifecycle, networks
from mostrador.datasets import (
    active_sales,
    calendars,
    custom,
    customer_view,
    first_purchase,
    receivables_history,
    refresh,
    retail_detail,
    sales_model,
    scorecard,
)
from mostrador.estimates import distinct, distribution
from mostrador.incremental import backfill, merges
from mostrador.kpis import (
    categories,
    channels,
    dashboard,
    orders,
    pricing,
    products,
    receivables,
    sales,
    sales_force,
)
from mostrador.models import baskets, clusters, forecast, recommendations, repurchase
from mostrador.plans import sale_lines
from mostrador.quality import (
    anomalies,
    coverage,
    fanout,
    reconciliation,
    sale_checks,
    source_checks,
    stray_payments,
    validation,
)
from mostrador.sinks import published, warehouse
from mostrador.sources import database, text_export
from mostrador.streaming import live_lines, live_payments, live_sales

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Preparing the sources": (
        database.extract_sources,
        database.extract_table,
        text_export.import_table,
        text_export.import_customer_terms,
        sale_lines.prejoin_sale_lines,
    ),
    "Published datasets": (
        refresh.scheduled_refresh,
        calendars.calendar_refresh,
        retail_detail.retail_detail_refresh,
        active_sales.active_sales_refresh,
        first_purchase.first_purchase_refresh,
        customer_view.customer_view_refresh,
        sales_model.sales_model_refresh,
        calendars.calendar_dimension,
        retail_detail.retail_lines_newest_first,
        scorecard.online_scorecard_refresh,
        receivables_history.receivables_history,
        custom.sql_dataset_refresh,
        custom.custom_dataset_refresh,
        refresh.warehouse_replace,
        warehouse.load_warehouse,
        published.compact_table,
        published.load_history,
    ),
    "Dashboard measures": (
        sales.kpi_sales_month,
        sales.kpi_growth,
        sales.kpi_year_to_date,
        sales.kpi_commercial_month,
        sales.kpi_new_returning,
        sales.kpi_geography_drilldown,
        channels.kpi_online_month,
        channels.kpi_by_channel,
        channels.kpi_trend,
        channels.kpi_rolling_daily,
        channels.kpi_peak_periods,
        products.kpi_top_products,
        products.kpi_online_top_products,
        products.kpi_product_share,
        products.kpi_product_drilldown,
        categories.kpi_by_category,
        categories.kpi_compare_years,
        categories.kpi_ticket_variation,
        categories.kpi_filter_cube,
        categories.sale_type_mix,
        pricing.growth_price_volume,
        pricing.promotion_performance,
        pricing.product_price_history,
        orders.kpi_order_hours,
        orders.campaign_uplift,
        orders.kpi_cancellations,
        orders.kpi_returns,
        sales_force.quota_attainment,
        sales_force.manager_performance,
        sales_force.distributor_sell_through,
        receivables.order_progress,
        receivables.debt_aging,
        receivables.payment_delay,
        dashboard.dashboard_adhoc_query,
    ),
    "Customers": (
        directory.customer_master,
        directory.customer_segments,
        directory.customer_directory_sorted,
        first_purchases.first_purchase_by_branch,
        first_purchases.first_retail_purchase,
        first_purchases.first_purchase_legacy_rule,
        lifecycle.first_purchase_cohorts,
        lifecycle.customer_activation,
        lifecycle.repurchase_intervals,
        lifecycle.customer_rfm,
        lifecycle.buyer_channel_migration,
        networks.duplicate_customer_clusters,
        networks.distributor_networks,
    ),
    "Data quality": (
        source_checks.source_schema_check,
        source_checks.orphan_reference_audit,
        fanout.config_fanout_guard,
        fanout.salon_fanout_impact,
        validation.line_validation,
        reconciliation.line_tables_reconciliation,
        reconciliation.payment_reconciliation,
        stray_payments.stray_payment_matching,
        coverage.dashboard_coverage_audit,
        anomalies.daily_sales_anomalies,
        sale_checks.sales_restatement,
        sale_checks.double_submitted_sales,
        sale_checks.discount_compliance,
    ),
    "Incremental loads": (
        merges.active_sales_merge,
        merges.line_staging_merge,
        backfill.retail_detail_backfill,
    ),
    "Streams": (
        live_sales.stream_channel_daily,
        live_sales.stream_first_purchase,
        live_lines.stream_retail_detail,
        live_lines.stream_best_sellers,
        live_payments.stream_payment_dedup,
        live_payments.stream_sale_payment_match,
    ),
    "Estimates": (
        distinct.approx_orders_and_buyers,
        distinct.approx_rolling_buyers,
        distinct.buyers_between,
        distribution.approx_ticket_quantiles,
        distribution.approx_best_sellers,
    ),
    "Models": (
        baskets.basket_pairs,
        baskets.frequent_product_sets,
        forecast.weekly_sales_forecast,
        repurchase.repurchase_model,
        clusters.customer_behaviour_clusters,
        recommendations.product_recommendations,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
