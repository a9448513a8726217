"""Reports over the committed sessions of a folder's session table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import session_reports as ops
from ..runtime import use_utc
from ..sources.tables import read_table


def committed(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return ops.committed_sessions(read_table(spark, base_dir, "session_history"), read_table(spark, base_dir, "rollover_runs"))


def committed_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return committed(spark, base_dir)


def sessions_per_channel_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.sessions_per_channel_day(committed(spark, base_dir))


def landing_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.landing_pages(committed(spark, base_dir))


def exit_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.exit_pages(committed(spark, base_dir))


def bounce_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.bounce_rate(committed(spark, base_dir))


def session_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.session_duration_stats(committed(spark, base_dir))


def approx_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.approx_duration_quantiles(committed(spark, base_dir))


def explode_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.explode_hits(committed(spark, base_dir))


def page_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.page_transitions(committed(spark, base_dir))


def next_page_markov(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.next_page_markov(committed(spark, base_dir))


def frequent_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.frequent_paths(committed(spark, base_dir))


def frequent_page_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.frequent_page_sets(committed(spark, base_dir))


def checkout_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.checkout_funnel(committed(spark, base_dir))


def midnight_spanning_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.midnight_spanning_sessions(committed(spark, base_dir))


def sample_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.sample_sessions(committed(spark, base_dir))


def session_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return ops.session_integrity_check(read_table(spark, base_dir, "session_history"))


def run_log_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return ops.run_log_gaps(read_table(spark, base_dir, "rollover_runs"))
