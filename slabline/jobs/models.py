"""Entry points of the learned views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slabline.jobs.common import holidays, order_events
from slabline.plans import models


def lead_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.lead_time_model(order_events(spark, data_dir))


def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.cancellation_model(order_events(spark, data_dir))


def customer_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_mix_clusters(order_events(spark, data_dir))


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.daily_volume_forecast(order_events(spark, data_dir))


def expected_ship_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.expected_ship_days(order_events(spark, data_dir), holidays(spark, data_dir))
