"""Clickstream tables that SQL finds by name, and rewrites of their partitions.

The tables live in a database of the session's catalog, each with its partitions:
``events`` by arrival day, ``sessions`` by session day and run, ``pending`` by run,
and ``runs``.  With a shared metastore other sessions see them too; Spark's
built-in catalog keeps the names as long as the session.

A partition is never rewritten in place.  New rows go to a new folder, and the
catalog is then pointed at it, so a rewrite that stops at any step leaves the
partition with its old or its new rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..operators.corrections import repaired_sessions
from ..schema import PENDING_COLUMNS, RUN_SCHEMA, STORED_COLUMNS, STORED_SESSION_COLUMNS
from .tables import NO_DAY, TARGET_ROWS_PER_FILE, spread_by_day


class Layout(NamedTuple):
    columns: list[str]
    partitions: list[str]
    clustering: list[str] = []


LAYOUTS = {
    "events": Layout(STORED_COLUMNS, ["ingest_date"]),
    "sessions": Layout(STORED_SESSION_COLUMNS, ["session_date", "run_date"], ["channel_id", "visitor_id"]),
    "pending": Layout(PENDING_COLUMNS, ["run_date"]),
    "runs": Layout(RUN_SCHEMA.fieldNames(), []),
}


class NamedTables:
    """The tables of one database; ``location`` is where its files go if it is new."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark, self.database, self.location = spark, database, location.rstrip("/")

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def create(self, **rows: DataFrame) -> None:
        """Create the database and each table with its given rows, where they don't exist yet.

        A table gets its name once all of its rows are written.  One that exists
        is left as it is, whatever rows are given.
        """
        where = self.location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{where}'")
        for table, given in rows.items():
            if not self.spark.catalog.tableExists(self.name(table)):
                writer = self._laid_out(table, given.select(LAYOUTS[table].columns)).write
                writer.format("parquet").partitionBy(*LAYOUTS[table].partitions).saveAsTable(self.name(table))

    def _laid_out(self, table: str, rows: DataFrame, target_rows: int = TARGET_ROWS_PER_FILE) -> DataFrame:
        """``rows`` in few files for each partition, clustered inside them."""
        parts, clustering = LAYOUTS[table].partitions, LAYOUTS[table].clustering
        spread = spread_by_day(rows, *parts, target_rows=target_rows) if parts else rows.coalesce(1)
        return spread.sortWithinPartitions(*parts, *clustering) if clustering else spread

    def describe(self) -> DataFrame:
        """``table_name, fields, partition_fields, rows`` of each table, as its name tells."""
        found = None
        for table in LAYOUTS:
            rows = self.spark.table(self.name(table))
            parts = [c.name for c in self.spark.catalog.listColumns(self.name(table)) if c.isPartition]
            fields = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema]
            row = rows.agg(F.count("*").alias("rows")).select(
                F.lit(table).alias("table_name"), F.lit(fields).cast("array<string>").alias("fields"),
                F.lit(parts).cast("array<string>").alias("partition_fields"), "rows",
            )
            found = row if found is None else found.union(row)
        return found

    def drop_event_day(self, day: dt.date) -> None:
        """Remove the events that arrived on one day, with their files."""
        self.spark.sql(f"ALTER TABLE {self.name('events')} DROP IF EXISTS PARTITION (ingest_date = DATE'{day.isoformat()}')")

    # -- rewrites ------------------------------------------------------------
    @staticmethod
    def _spec(partition: str) -> str:
        """A partition as SQL names it, from its folders' names."""
        values = (part.split("=", 1) for part in partition.split("/"))
        return ", ".join(f"{name} = {'null' if value == NO_DAY else repr(value)}" for name, value in values)

    def _partitions(self, table: str, rows: DataFrame) -> list[str]:
        """The partitions that hold ``rows``, as their folders are named."""
        parts = LAYOUTS[table].partitions
        return ["/".join(f"{p}={NO_DAY if r[p] is None else r[p]}" for p in parts) for r in rows.select(parts).distinct().collect()]

    def rewrite(self, table: str, partitions: list[str], rows: DataFrame, target_rows: int = TARGET_ROWS_PER_FILE) -> None:
        """Let these partitions hold ``rows`` and nothing else; all rows must belong to them.

        The rows may be read from the table itself.  When a partition points at
        its new folder, the old one is emptied.  A stop before that leaves files
        that no table reads.
        """
        new = f"{self.location}/{table}-{uuid.uuid4().hex[:12]}"
        self._laid_out(table, rows, target_rows).write.partitionBy(*LAYOUTS[table].partitions).parquet(new)
        filled = set(self._partitions(table, self.spark.read.schema(rows.schema).parquet(new)))
        known = {row.partition for row in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()}
        for partition in partitions:
            spec = f"PARTITION ({self._spec(partition)})"
            if partition not in filled:
                self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {spec}")
            elif partition not in known:
                self.spark.sql(f"ALTER TABLE {self.name(table)} ADD {spec} LOCATION '{new}/{partition}'")
            else:
                told = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)} {spec}")
                old = told.where("col_name = 'Location'").first().data_type
                self.spark.sql(f"ALTER TABLE {self.name(table)} {spec} SET LOCATION '{new}/{partition}'")
                self._empty(old, rows.drop(*LAYOUTS[table].partitions))
        self.spark.catalog.refreshTable(self.name(table))

    def _empty(self, folder: str, like: DataFrame) -> None:
        self.spark.createDataFrame([], like.schema).write.mode("overwrite").parquet(folder)

    def compact(self, table: str, target_rows: int = TARGET_ROWS_PER_FILE) -> None:
        """Rewrite each partition into files of about ``target_rows`` rows."""
        rows = self.spark.table(self.name(table))
        self.rewrite(table, self._partitions(table, rows), rows, target_rows)

    def erase(self, table: str, gone: Column) -> None:
        """Remove the rows for which ``gone`` is true; only their partitions are rewritten."""
        rows, parts = self.spark.table(self.name(table)), LAYOUTS[table].partitions
        touched = rows.where(gone).select([F.col(p).alias(f"_{p}") for p in parts]).distinct()
        same = [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in parts]
        stay = rows.where(~F.coalesce(gone, F.lit(False))).join(F.broadcast(touched), same, "left_semi")
        self.rewrite(table, self._partitions(table, rows.where(gone)), stay)

    def repair_sessions(self) -> None:
        """Let every stored session agree with its own hits, and store each once.

        A session whose first hit is on another day moves to that day's
        partition.  It is added there before it leaves its old one, so a stop in
        between loses none, and the next repair removes what is there twice.
        """
        rows = self.spark.table(self.name("sessions"))
        wrong = self._partitions("sessions", rows.exceptAll(repaired_sessions(rows)))
        away = ~F.col("session_date").eqNullSafe(utc_date(F.array_min("hits.timestamp")))
        moved = repaired_sessions(rows.where(away)).checkpoint()
        if arrivals := self._partitions("sessions", moved):
            self.rewrite("sessions", arrivals, self._of("sessions", arrivals).unionByName(moved))
        if touched := sorted({*arrivals, *wrong}):
            self.rewrite("sessions", touched, repaired_sessions(self._of("sessions", touched)))

    def _of(self, table: str, partitions: list[str]) -> DataFrame:
        """The rows of some partitions; the condition reaches the catalog, which lists only their files."""
        found = F.lit(False)
        for partition in partitions:
            values = (part.split("=", 1) for part in partition.split("/"))
            same = [F.col(name).eqNullSafe(F.lit(None if value == NO_DAY else value).cast("date")) for name, value in values]
            found |= reduce(and_, same)
        return self.spark.table(self.name(table)).where(found)
