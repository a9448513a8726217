"""Session jobs over a folder of tables (``{base_dir}/{table}.parquet``).

Each function reads the stored tables it needs and returns the result as a
lazy DataFrame; nothing is collected.  Dates default to the run the stored
history ends with, and can be passed explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import DEFAULT_GRACE, as_date, as_utc_datetime
from ..operators import sessions as ops
from ..runtime import use_utc
from ..schema import SESSION_COLUMNS, STORED_COLUMNS
from ..sources.tables import read_table

DEFAULT_CUTOFF = "2026-03-16"
LAST_CARRIED_RUN = "2026-03-01"


def page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "page_views").select(*STORED_COLUMNS)


def run_input(spark: SparkSession, base_dir: str, cutoff=DEFAULT_CUTOFF, grace=DEFAULT_GRACE) -> DataFrame:
    """What a run at ``cutoff + grace`` sees: timed events stored by then."""
    run_at = as_utc_datetime(cutoff) + grace
    return page_views(spark, base_dir).where(
        (F.col("ingest_ts") <= F.lit(run_at)) & F.col("timestamp").isNotNull()
    )


def history(spark: SparkSession, base_dir: str, carried_run=LAST_CARRIED_RUN, arrived_by: dt.datetime | None = None) -> DataFrame:
    """All timed events: page views stored (by ``arrived_by``, if given) plus the state carried by ``carried_run``."""
    pending = read_table(spark, base_dir, "pending_views").where(F.col("run_date") == F.lit(as_date(carried_run)))
    stored = page_views(spark, base_dir)
    if arrived_by is not None:
        stored = stored.where(F.col("ingest_ts") <= F.lit(arrived_by))
    return (
        stored.unionByName(pending.select(*STORED_COLUMNS))
        .where(F.col("timestamp").isNotNull())
    )


def visitor_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.with_last_seen(page_views(spark, base_dir)).select(*STORED_COLUMNS, "last_timestamp")


def closed_events(spark: SparkSession, base_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return ops.closed_events(run_input(spark, base_dir, cutoff), cutoff).select(*STORED_COLUMNS)


def carryover_events(spark: SparkSession, base_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return ops.carryover_events(run_input(spark, base_dir, cutoff), cutoff).select(*STORED_COLUMNS)


def open_visitor_events(spark: SparkSession, base_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return ops.open_visitor_events(run_input(spark, base_dir, cutoff), cutoff).select(*STORED_COLUMNS)


def close_sessions(spark: SparkSession, base_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return ops.close_sessions(run_input(spark, base_dir, cutoff), cutoff).select(*SESSION_COLUMNS)


def backfill_sessions(spark: SparkSession, base_dir: str, grace: dt.timedelta = DEFAULT_GRACE) -> DataFrame:
    return ops.backfill_sessions(history(spark, base_dir), grace)


def long_open_sessions(spark: SparkSession, base_dir: str, min_days: int = 7) -> DataFrame:
    return ops.long_open_sessions(history(spark, base_dir), min_days)


def classify_arrivals(spark: SparkSession, base_dir: str, grace: dt.timedelta = DEFAULT_GRACE) -> DataFrame:
    return ops.classify_arrivals(page_views(spark, base_dir), grace)
