"""Entry points of the order, customer, trend and audit views."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from slabline.jobs.common import holidays, order_events, write_parquet
from slabline.plans import builder_names, customers, order_sizes, orders, planning, quality, repair, trends, waiting
from slabline.sources.folders import output_dir


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_status_history(order_events(spark, data_dir))


def order_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_latest_status(order_events(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.open_order_backlog(order_events(spark, data_dir))


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.status_transition_counts(order_events(spark, data_dir))


def cancellation_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.cancellation_rate_by_type(order_events(spark, data_dir))


def order_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_cycle_times(order_events(spark, data_dir))


def rework_rate_by_material(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.rework_rate_by_material(order_events(spark, data_dir))


def region_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.region_backlog_by_day(order_events(spark, data_dir))


def late_installations(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.late_installations(order_events(spark, data_dir))


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_size_distribution(order_events(spark, data_dir))


def customer_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_daily_volume(order_events(spark, data_dir))


def top_customers_by_sqft(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_customers_by_sqft(order_events(spark, data_dir))


def customer_first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_first_orders(order_events(spark, data_dir))


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_retention_cohorts(order_events(spark, data_dir))


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.order_documents(order_events(spark, data_dir))


def slab_requirements_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.slab_requirements_by_week(order_events(spark, data_dir))


def installation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.installation_conflicts(order_events(spark, data_dir), holidays(spark, data_dir))


def heavy_hitter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.heavy_hitter_customers(order_events(spark, data_dir))


def rolling_7day_sqft_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rolling_7day_sqft_by_status(order_events(spark, data_dir))


def cumulative_sqft_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.cumulative_sqft_by_region(order_events(spark, data_dir))


def smoothed_daily_sqft(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.smoothed_daily_sqft(order_events(spark, data_dir))


def daily_sqft_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_sqft_trend(order_events(spark, data_dir))


def sqft_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.sqft_anomaly_days(order_events(spark, data_dir))


def daily_status_pivot_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_status_pivot_by_region(order_events(spark, data_dir))


def daily_orders_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_orders_rollup(order_events(spark, data_dir))


def weekly_orders_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.weekly_orders_by_type(order_events(spark, data_dir))


def monthly_sqft_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_sqft_by_region(order_events(spark, data_dir))


def monthly_orders_by_material_and_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_orders_by_material_and_region(order_events(spark, data_dir))


def lead_time_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.lead_time_by_region(order_events(spark, data_dir))


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.approx_lead_time_quantiles(order_events(spark, data_dir))


def region_material_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.region_material_share(order_events(spark, data_dir))


def approx_distinct_orders_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.approx_distinct_orders_by_type(order_events(spark, data_dir))


def quantity_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quantity_parse_audit(order_events(spark, data_dir))


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_parse_audit(order_events(spark, data_dir))


def duplicate_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_event_rows(order_events(spark, data_dir))


def data_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_daily(order_events(spark, data_dir))


def material_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.material_spelling_variants(order_events(spark, data_dir))


def events_outside_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.events_outside_calendar(order_events(spark, data_dir))


def unnumbered_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unnumbered_order_lines(order_events(spark, data_dir))


def quarantine_invalid_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every unusable event row, once per reason, to the quarantine
    table and return the written table."""
    out = output_dir(spark, out_dir, "quarantine_invalid_events")
    return write_parquet(quality.quarantine_invalid_events(order_events(spark, data_dir)), f"{out}/quarantine")


def open_order_survival(spark: SparkSession, data_dir: str, today: str = "2017-12-31") -> DataFrame:
    """Chances that the orders open on ``today`` ship within 1, 2 and 4 weeks."""
    return waiting.open_order_survival(order_events(spark, data_dir), _dt.date.fromisoformat(today))


def load_during_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return waiting.load_during_stage(order_events(spark, data_dir))


def recover_order_numbers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rows without an order number and the orders they belong to
    (``recovered/``); writes the event table anew with the numbers filled in
    (``order_events/``)."""
    out = output_dir(spark, out_dir, "recover_order_numbers")
    events = order_events(spark, data_dir)
    recovered = write_parquet(repair.recover_order_numbers(events), f"{out}/recovered")
    repair.with_recovered_numbers(events, recovered).write.mode("overwrite").parquet(f"{out}/order_events")
    return recovered


def clean_event_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed and tidied event log, written to a table of its own."""
    out = output_dir(spark, out_dir, "clean_event_table")
    return write_parquet(repair.clean_event_table(order_events(spark, data_dir)), f"{out}/events")


def builder_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return builder_names.builder_name_matches(order_events(spark, data_dir))


def stored_order_size_quantiles(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                year: int = 2017) -> DataFrame:
    """Write a summary of order sizes per region and day (``daily_sizes/``)
    and answer the year's months, quarters and the whole year from it.
    ``order_sizes.size_quantiles`` answers any other range."""
    out = output_dir(spark, out_dir, "stored_order_size_quantiles")
    summaries = write_parquet(order_sizes.daily_size_summaries(order_events(spark, data_dir)), f"{out}/daily_sizes")
    return order_sizes.size_quantiles(summaries, order_sizes.months_quarters_and_year(year))
