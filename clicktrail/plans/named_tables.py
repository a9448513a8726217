"""Jobs over tables that SQL finds by name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..runtime import fresh_folder, use_utc
from ..schema import STORED_COLUMNS, STORED_SESSION_COLUMNS
from ..sources.catalog import NamedTables
from ..sources.tables import read_table

#: The named table of each of a folder's tables.
SOURCES = {"events": "page_views", "sessions": "session_history", "pending": "pending_views", "runs": "rollover_runs"}


def named_tables(spark: SparkSession, base_dir: str, tables=tuple(SOURCES), database: str | None = None) -> NamedTables:
    """Named tables with the rows of a folder's tables, in a database of their own unless one is given."""
    use_utc(spark)
    found = NamedTables(spark, database or f"clicktrail_{uuid.uuid4().hex[:12]}", fresh_folder(spark, "database"))
    found.create(**{table: read_table(spark, base_dir, SOURCES[table]) for table in tables})
    return found


def init_dataset(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """The four named tables, their fields, partitions and numbers of rows."""
    return named_tables(spark, base_dir, database=database).describe()


def compact_event_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event table after rewriting every arrival day into fewer files."""
    tables = named_tables(spark, base_dir, ("events",))
    tables.compact("events")
    return spark.table(tables.name("events")).select(*STORED_COLUMNS)


def repair_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The session table after mending its rows."""
    tables = named_tables(spark, base_dir, ("sessions",))
    tables.repair_sessions()
    return spark.table(tables.name("sessions")).select(*STORED_SESSION_COLUMNS)
