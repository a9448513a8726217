"""Traffic and data-quality reports over the stored page views of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import traffic as ops
from .sessions import page_views


def daily_channel_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.daily_channel_traffic(page_views(spark, base_dir))


def approx_daily_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.approx_daily_visitors(page_views(spark, base_dir))


def hourly_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.hourly_hits(page_views(spark, base_dir))


def sliding_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.sliding_hits(page_views(spark, base_dir))


def top_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.top_pages(page_views(spark, base_dir))


def url_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.url_parts(page_views(spark, base_dir))


def referrer_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.referrer_hosts(page_views(spark, base_dir))


def offset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.offset_profile(page_views(spark, base_dir))


def heavy_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.heavy_visitors(page_views(spark, base_dir))


def id_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.id_variants(page_views(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.null_profile(page_views(spark, base_dir))


def cross_channel_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.cross_channel_visitors(page_views(spark, base_dir))


def returning_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.returning_visitors(page_views(spark, base_dir))


def weekly_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.weekly_cohort_retention(page_views(spark, base_dir))


def visitor_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.visitor_profile(page_views(spark, base_dir))


def duplicate_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.duplicate_event_report(page_views(spark, base_dir))


def dedupe_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.dedupe_events(page_views(spark, base_dir))


def arrival_lag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.arrival_lag_profile(page_views(spark, base_dir))


def arrival_day_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.arrival_day_slots(page_views(spark, base_dir))


def approx_top_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.approx_top_pages(page_views(spark, base_dir))
