"""Parquet tables of a clickstream dataset and the writes that maintain them.

A dataset is a folder holding these tables:

* ``events``   stored page views, partitioned by ``ingest_date`` (arrival day)
* ``arrivals`` page views ingested from request bodies, one folder per
  nightly ingest batch (``batch_date``), so a rerun replaces its batch
* ``pending``  carried events of open visitors, partitioned by ``run_date``
* ``sessions`` written sessions, partitioned by ``run_date``, ``session_date``
* ``runs``     one row per finished daily run
* ``rejects``  body elements that could not be stored, with a reason
* ``recovered`` which of those were mended and stored later

Every change is a Spark write: appends add files, and replacing a day or a
run overwrites exactly that partition folder, so a rerun replaces rather
than duplicates.  Nothing outside the dataset folder is touched.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import as_date, utc_date
from ..schema import (
    EVENT_COLUMNS,
    PENDING_SCHEMA,
    RECOVERED_SCHEMA,
    REJECT_SCHEMA,
    RUN_LOG_SCHEMA,
    RUN_SCHEMA,
    STORED_COLUMNS,
    STORED_EVENT_SCHEMA,
    STORED_SESSION_COLUMNS,
    STORED_SESSION_SCHEMA,
)

# Rows per output file when a day is compacted; about 128 MB of page views.
TARGET_ROWS_PER_FILE = 1_000_000
# Rows per file of appended events. A run reads only a day or two, so a day has to come in enough files for all cores.
APPENDED_ROWS_PER_FILE = 200_000
# The name that Spark gives to the folder of rows without a partition value.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _partition_values(df: DataFrame, column: str) -> list[str]:
    """Partition values present in the files behind ``df`` (from the listing)."""
    pat = re.compile(rf"/{column}=([^/]+)/")
    return sorted({m.group(1) for f in df.inputFiles() if (m := pat.search(f))})


def _days_with_rows(df: DataFrame, column: str, before: dt.date) -> list[str]:
    """Partition values before ``before`` that still hold rows.

    The filter on the partition column prunes every later folder, and only
    the distinct values (at most one per day) reach the driver.
    """
    rows = df.where(F.col(column) < F.lit(before)).select(column).distinct().collect()
    return sorted(r[column].isoformat() for r in rows)


def _row(spark: SparkSession, schema: T.StructType, values: Sequence, rows: int = 1) -> DataFrame:
    """``rows`` equal rows of literal ``values``, made by Spark itself: no Python worker has to start for them."""
    columns = [F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(schema.fields, values, strict=True)]
    return spark.range(0, rows, 1, 1).select(*columns).coalesce(1)


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return _row(spark, schema, [None] * len(schema.fields), 0)


def spread_by_day(df: DataFrame, *days: str, target_rows: int = TARGET_ROWS_PER_FILE) -> DataFrame:
    """Shuffle rows so each partition's rows go to ``ceil(rows / target_rows)`` tasks.

    ``days`` are the columns that the table is partitioned by.  A plain
    ``repartition(*days)`` would send a whole day to one task; the per-day
    counts (one row per day, so broadcast) decide how many files a day gets,
    and a row hash picks the file.  Rows without a day are kept.
    """
    names = [f"_day{i}" for i in range(len(days))]
    per_day = df.groupBy(*[F.col(d).alias(n) for d, n in zip(days, names)]).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(target_rows)).cast("int").alias("_files")
    )
    same = [df[d].eqNullSafe(per_day[n]) for d, n in zip(days, names)]
    with_file = df.join(F.broadcast(per_day), same).withColumn("_file", F.pmod(F.xxhash64(*df.columns), F.col("_files")))
    return with_file.repartition(*days, "_file").select(*df.columns)


def arrived_between(events: DataFrame, since: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """Rows with ``since < ingest_ts <= until``; the bound is pushed into a Parquet scan."""
    found = events.where(F.col("ingest_ts") <= F.lit(until))
    return found if since is None else found.where(F.col("ingest_ts") > F.lit(since))


class Dataset:
    """The five tables of one clickstream dataset under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- locations -------------------------------------------------------
    @property
    def events_path(self) -> str:
        return f"{self.root}/events"

    @property
    def pending_path(self) -> str:
        return f"{self.root}/pending"

    @property
    def sessions_path(self) -> str:
        return f"{self.root}/sessions"

    @property
    def runs_path(self) -> str:
        return f"{self.root}/runs"

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/rejects"

    @property
    def arrivals_path(self) -> str:
        return f"{self.root}/arrivals"

    @property
    def batch_rejects_path(self) -> str:
        return f"{self.root}/batch_rejects"

    # -- creation ----------------------------------------------------------
    def create(self) -> "Dataset":
        """Create the five empty tables with their declared schemas."""
        s = self.spark
        _empty(s, STORED_EVENT_SCHEMA).write.mode("ignore").partitionBy("ingest_date").parquet(self.events_path)
        _empty(s, PENDING_SCHEMA).write.mode("ignore").partitionBy("run_date").parquet(self.pending_path)
        _empty(s, STORED_SESSION_SCHEMA).write.mode("ignore").partitionBy("run_date", "session_date").parquet(
            self.sessions_path
        )
        _empty(s, RUN_LOG_SCHEMA).write.mode("ignore").parquet(self.runs_path)
        _empty(s, REJECT_SCHEMA).write.mode("ignore").parquet(self.rejects_path)
        _empty(s, RECOVERED_SCHEMA).write.mode("ignore").parquet(self.recovered_path)
        arrivals = type(STORED_EVENT_SCHEMA)(STORED_EVENT_SCHEMA.fields + [T.StructField("batch_date", T.DateType())])
        _empty(s, arrivals).write.mode("ignore").partitionBy("batch_date").parquet(self.arrivals_path)
        batch_rejects = T.StructType([*REJECT_SCHEMA.fields, T.StructField("batch_date", T.DateType())])
        _empty(s, batch_rejects).write.mode("ignore").partitionBy("batch_date").parquet(self.batch_rejects_path)
        return self

    def import_tables(
        self,
        events: DataFrame | None = None,
        pending: DataFrame | None = None,
        sessions: DataFrame | None = None,
        runs: DataFrame | None = None,
    ) -> "Dataset":
        """Load existing tables into the dataset's layout (a one-time migration)."""
        if events is not None:
            self.append_by_arrival_day(events.select(*STORED_COLUMNS))
        if pending is not None:
            (
                spread_by_day(pending.select(*PENDING_SCHEMA.fieldNames()), "run_date")
                .write.mode("append")
                .partitionBy("run_date")
                .parquet(self.pending_path)
            )
        if sessions is not None:
            (
                spread_by_day(sessions.select(*STORED_SESSION_COLUMNS), "run_date", "session_date")
                .sortWithinPartitions("channel_id", "visitor_id")
                .write.mode("append")
                .partitionBy("run_date", "session_date")
                .parquet(self.sessions_path)
            )
        if runs is not None:
            runs.select(*RUN_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(self.runs_path)
        return self

    # -- reads -------------------------------------------------------------
    def events(self) -> DataFrame:
        return self.spark.read.schema(STORED_EVENT_SCHEMA).parquet(self.events_path).select(*STORED_COLUMNS)

    def pending(self) -> DataFrame:
        return self.spark.read.schema(PENDING_SCHEMA).parquet(self.pending_path).select(*PENDING_SCHEMA.fieldNames())

    def sessions(self) -> DataFrame:
        return (
            self.spark.read.schema(STORED_SESSION_SCHEMA)
            .parquet(self.sessions_path)
            .select(*STORED_SESSION_COLUMNS)
        )

    def runs(self) -> DataFrame:
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.runs_path)

    def rejects(self) -> DataFrame:
        return self.spark.read.schema(REJECT_SCHEMA).parquet(self.rejects_path)

    def batch_rejects(self) -> DataFrame:
        """Rejects of the nightly ingest batches."""
        schema = T.StructType([*REJECT_SCHEMA.fields, T.StructField("batch_date", T.DateType())])
        return self.spark.read.schema(schema).parquet(self.batch_rejects_path)

    def arrivals(self) -> DataFrame:
        schema = type(STORED_EVENT_SCHEMA)(STORED_EVENT_SCHEMA.fields + [T.StructField("batch_date", T.DateType())])
        return self.spark.read.schema(schema).parquet(self.arrivals_path)

    def scan_event_days(self, since: dt.datetime | None, until: dt.datetime) -> DataFrame:
        """Events with ``since < ingest_ts <= until``, duplicates kept.

        The bound on ``ingest_date`` prunes partition folders before any file
        is opened; the bound on ``ingest_ts`` is pushed into the Parquet scan.
        """
        stored, batches = self.events().where(F.col("ingest_date") <= F.lit(until.date())), self.arrivals()
        if since is not None:
            stored = stored.where(F.col("ingest_date") >= F.lit(since.date()))
            batches = batches.where(F.col("batch_date") >= F.lit(since.date()))
        return arrived_between(stored.unionByName(batches.select(*STORED_COLUMNS)), since, until)

    # -- writes ------------------------------------------------------------
    def append_by_arrival_day(self, events: DataFrame) -> None:
        """Append events to the partition of their arrival day.

        ``ingest_ts`` must be set; ``ingest_date`` is derived from it, so an
        event lands by arrival whatever its own timestamp says.
        """
        out = events.withColumn("ingest_date", utc_date("ingest_ts")).select(*STORED_COLUMNS)
        rows = spread_by_day(out, "ingest_date", target_rows=APPENDED_ROWS_PER_FILE)
        rows.write.mode("append").partitionBy("ingest_date").parquet(self.events_path)

    def append_by_event_day(self, events: DataFrame) -> None:
        """Append history whose arrival is unknown, each row under its event day.

        Rows without a timestamp cannot be placed and are not stored.
        """
        hist = events.where(F.col("timestamp").isNotNull()).withColumn("ingest_ts", F.col("timestamp"))
        self.append_by_arrival_day(hist.select(*EVENT_COLUMNS, "ingest_ts"))

    def write_sessions(self, sessions: DataFrame, run_date: dt.date) -> None:
        """Replace the sessions of one run (and only that run).

        The ``run_date`` folder is overwritten as a whole, so a rerun never
        duplicates and an empty result clears an earlier attempt.  Rows are
        sorted by channel and visitor within files, the clustering readers
        filter on; the sort reuses the aggregation's partitions, so writing
        adds no shuffle.
        """
        run_date = as_date(run_date)
        out = sessions.withColumn("session_date", utc_date("start_time")).select(*STORED_SESSION_COLUMNS[:-1])
        (
            out.sortWithinPartitions("session_date", "channel_id", "visitor_id")
            .write.mode("overwrite")
            .partitionBy("session_date")
            .parquet(f"{self.sessions_path}/run_date={run_date.isoformat()}")
        )

    def write_pending(self, events: DataFrame, run_date: dt.date) -> None:
        """Replace the carried events of one run; an empty input clears it."""
        run_date = as_date(run_date)
        (
            events.select(*STORED_COLUMNS)
            .write.mode("overwrite")
            .parquet(f"{self.pending_path}/run_date={run_date.isoformat()}")
        )

    def record_run(
        self, run_date: dt.date, run_at: dt.datetime, started_at: dt.datetime, stats: dict | None = None
    ) -> None:
        """Mark a run finished by appending its row (and row balance) to the run log."""
        finished = dt.datetime.now(dt.timezone.utc)
        stats = stats or {}
        extra = tuple(stats.get(f.name) for f in RUN_LOG_SCHEMA.fields[4:])
        row = (as_date(run_date), run_at, started_at, finished, *extra)
        _row(self.spark, RUN_LOG_SCHEMA, row).write.mode("append").parquet(self.runs_path)

    @property
    def recovered_path(self) -> str:
        return f"{self.root}/recovered"

    def recovered(self) -> DataFrame:
        """Which rejected elements were recovered, and under which arrival time they are stored."""
        return self.spark.read.schema(RECOVERED_SCHEMA).parquet(self.recovered_path)

    def append_recovered(self, events: DataFrame, at: dt.datetime) -> DataFrame:
        """Store recovered events (``payload_id, pos`` and the event columns) as arrived ``at``, each only once.

        Each element is first noted with its arrival time; then the events are
        appended that the table lacks under the times noted.  So a second call,
        at whatever time, adds nothing, and one after a stop adds what is missing.
        Returns ``events`` with ``ingest_ts`` and ``ingest_date``.
        """
        noted = self.recovered()
        events.join(noted, ["payload_id", "pos"], "left_anti").select("payload_id", "pos", F.lit(at).alias("ingest_ts")).write.mode("append").parquet(
            self.recovered_path
        )
        noted = self.recovered()
        wanted = events.join(noted, ["payload_id", "pos"]).withColumn("ingest_date", utc_date("ingest_ts")).checkpoint()
        times = noted.select("ingest_ts").distinct()
        stored = self.events().join(F.broadcast(times), "ingest_ts", "left_semi").select(*STORED_COLUMNS)
        self.append_by_arrival_day(wanted.select(*STORED_COLUMNS).exceptAll(stored))
        return wanted

    def append_rejects(self, rejects: DataFrame) -> None:
        rejects.select(*REJECT_SCHEMA.fieldNames()).write.mode("append").parquet(self.rejects_path)

    def write_arrival_batch(self, events: DataFrame, rejects: DataFrame, batch_date: dt.date) -> None:
        """Store one ingest batch; a rerun of the batch replaces it."""
        day = as_date(batch_date).isoformat()
        out = events.withColumn("ingest_date", utc_date("ingest_ts")).select(*STORED_COLUMNS)
        out.write.mode("overwrite").parquet(f"{self.arrivals_path}/batch_date={day}")
        rejects.select(*REJECT_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
            f"{self.batch_rejects_path}/batch_date={day}"
        )

    def expire_arrival_batches(self, before: dt.date) -> list[str]:
        dropped = _days_with_rows(self.arrivals(), "batch_date", as_date(before))
        for day in dropped:
            _empty(self.spark, STORED_EVENT_SCHEMA).write.mode("overwrite").parquet(f"{self.arrivals_path}/batch_date={day}")
        return dropped

    # -- maintenance ---------------------------------------------------------
    def _clear_partition(self, table_path: str, column: str, value: str, schema) -> None:
        """Overwrite one partition folder with no rows."""
        part_schema = type(schema)([f for f in schema.fields if f.name != column])
        _empty(self.spark, part_schema).write.mode("overwrite").parquet(f"{table_path}/{column}={value}")

    def expire_event_days(self, before: dt.date) -> list[str]:
        """Drop every event partition whose arrival day is before ``before``.

        Later days are untouched; running it twice changes nothing.
        Returns the dropped days.
        """
        before = as_date(before)
        dropped = _days_with_rows(self.events(), "ingest_date", before)
        for day in dropped:
            self._clear_partition(self.events_path, "ingest_date", day, STORED_EVENT_SCHEMA)
        return dropped

    def expire_pending(self, keep_from: dt.date) -> list[str]:
        """Drop carried state of runs older than ``keep_from``."""
        dropped = _days_with_rows(self.pending(), "run_date", as_date(keep_from))
        for day in dropped:
            self._clear_partition(self.pending_path, "run_date", day, PENDING_SCHEMA)
        return dropped

    def erase_visitor(self, visitor_id: str) -> list[tuple[str, int, int]]:
        """Remove every row of one visitor from the dataset.

        Only the partitions holding the visitor are rewritten; every other row
        stays as it is.  Returns ``(table, rows_removed, rows_left)``; events
        of ingest batches count as page views.  Rejected elements whose JSON
        text names the visitor go as well.
        """
        theirs = F.col("visitor_id").eqNullSafe(F.lit(visitor_id))
        named = F.coalesce(F.contains("raw", F.lit(visitor_id)), F.lit(False))
        events = self._erase(self.events_path, self.events, theirs, "ingest_date")
        batches = self._erase(self.arrivals_path, self.arrivals, theirs, "batch_date")
        report = [
            ("page_views", events[0] + batches[0], events[1] + batches[1]),
            ("pending_views", *self._erase(self.pending_path, self.pending, theirs, "run_date")),
            ("session_history", *self._erase(self.sessions_path, self.sessions, theirs, "run_date", "session_date")),
        ]
        self._erase(self.rejects_path, self.rejects, named)
        self._erase(self.batch_rejects_path, self.batch_rejects, named, "batch_date")
        return report

    def _erase(self, path: str, read: Callable[[], DataFrame], gone: Column, *parts: str) -> tuple[int, int]:
        """Rewrites the partitions that hold rows to erase; the numbers of rows removed and left.

        The rows that stay are checkpointed first, so a stopped rewrite has not
        lost its only copy.  A partition without such rows is cleared.
        """
        rows = read()
        counts = rows.groupBy(*parts).agg(F.count_if(gone).alias("removed"), F.count(F.lit(1)).alias("rows")).checkpoint()
        removed, total = counts.agg(F.coalesce(F.sum("removed"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
        if not removed:
            return 0, total
        stay = rows.where(~gone)
        if not parts:
            stay.checkpoint().write.mode("overwrite").parquet(path)
            return removed, total - removed
        touched = counts.where("removed > 0").select(*[F.col(p).alias(f"_{p}") for p in parts])
        stay = stay.join(touched, [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in parts], "left_semi").checkpoint()
        stay.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
        none = _empty(self.spark, rows.drop(*parts).schema)
        for row in counts.where("removed = rows").collect():  # no row is left to write, so the folder is still the old one
            folder = "/".join(f"{p}={row[p].isoformat() if row[p] else NO_DAY}" for p in parts)
            none.write.mode("overwrite").parquet(f"{path}/{folder}")
        return removed, total - removed
