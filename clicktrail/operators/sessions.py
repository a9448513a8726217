"""Sessionization: the closing rule of the daily run and its one-pass form.

A visitor is identified by ``visitor_id`` alone (all NULL ids are one
visitor) and is open at a cutoff while any of their events, on any channel,
is at or after it.  Closed visitors give one session per channel, with every
hit in canonical order.  There is no inactivity timeout.

Scale notes.  Openness is decided from a per-visitor aggregate (map-side
combined, so a crawler holding a tenth of all rows is a single small row)
and applied with a join.  Spark's adaptive execution turns that join into a
broadcast when the measured visitor table is small and splits skewed
partitions otherwise, so no window ever sorts one visitor's events in one
task.  The only per-key collection left is a session's own ``hits`` array,
which is the output itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hits import ordered_hits
from ..functions.time import DEFAULT_GRACE, date_deadline, day_cutoff, utc_date
from ..schema import SESSION_COLUMNS


def _cutoff(cutoff) -> Column:
    if isinstance(cutoff, Column):
        return cutoff
    if isinstance(cutoff, dt.datetime):
        return F.lit(cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=dt.timezone.utc))
    return day_cutoff(cutoff)


def _join_visitors(events: DataFrame, visitors: DataFrame, how: str) -> DataFrame:
    """Join on ``visitor_id`` with NULL equal to NULL."""
    v = visitors.withColumnRenamed("visitor_id", "_visitor")
    joined = events.join(v, events["visitor_id"].eqNullSafe(v["_visitor"]), how)
    return joined.drop("_visitor") if how not in ("left_semi", "left_anti") else joined


def last_seen(events: DataFrame) -> DataFrame:
    """One row per visitor with the latest timestamp over all channels."""
    return events.groupBy("visitor_id").agg(F.max("timestamp").alias("last_timestamp"))


def with_last_seen(events: DataFrame) -> DataFrame:
    """Every event with its visitor's latest timestamp as ``last_timestamp``.

    Tasks hold the visitors, one row each, and pass the events by unsorted, so
    a crawler's events need no memory.
    """
    return _join_visitors(events, last_seen(events).hint("shuffle_hash"), "inner")


def open_visitors(events: DataFrame, cutoff) -> DataFrame:
    """Visitors with an event at or after the cutoff."""
    return events.where(F.col("timestamp") >= _cutoff(cutoff)).select("visitor_id").distinct()


def closed_events(events: DataFrame, cutoff, inclusive: bool = False, still_open: DataFrame | None = None) -> DataFrame:
    """Events of visitors whose latest hit is before the cutoff.

    ``inclusive=True`` also closes visitors last seen exactly at the cutoff,
    which makes such a visitor both closed and carried.  ``still_open`` gives the
    open visitors when the caller already has them.
    """
    if still_open is None:
        c = _cutoff(cutoff)
        opener = F.col("timestamp") > c if inclusive else F.col("timestamp") >= c
        still_open = events.where(opener).select("visitor_id").distinct()
    return _join_visitors(events, still_open, "left_anti")


def open_visitor_events(events: DataFrame, cutoff, still_open: DataFrame | None = None) -> DataFrame:
    """All events of visitors still open at the cutoff, before and after it."""
    return _join_visitors(events, open_visitors(events, cutoff) if still_open is None else still_open, "left_semi")


def carryover_events(events: DataFrame, cutoff) -> DataFrame:
    """Pre-cutoff events of visitors still open at the cutoff."""
    return open_visitor_events(events, cutoff).where(F.col("timestamp") < _cutoff(cutoff))


def session_aggregates(include_hits: bool = True) -> list[Column]:
    cols = [
        F.max("timezone_offset").alias("timezone_offset"),
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("hit_count"),
    ]
    if include_hits:
        cols.append(ordered_hits().alias("hits"))
    return cols


def rollup_sessions(events: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One session per channel and visitor (plus ``extra_keys``)."""
    keys = ["channel_id", "visitor_id", *extra_keys]
    return events.groupBy(*keys).agg(*session_aggregates()).select(*keys, *SESSION_COLUMNS[2:])


def close_sessions(events: DataFrame, cutoff, inclusive: bool = False, still_open: DataFrame | None = None) -> DataFrame:
    """Sessions of the visitors closed at the cutoff."""
    return rollup_sessions(closed_events(events, cutoff, inclusive, still_open))


def visitor_segments(events: DataFrame, grace: dt.timedelta = DEFAULT_GRACE) -> DataFrame:
    """Segment number of every active (visitor, UTC day), and when that segment ends.

    Consecutive hits ``a`` and ``b`` of a visitor are in different segments
    exactly when ``b > deadline(a)``.  Within a day that never happens, so
    the rule only compares a day's first hit with the deadline of the
    previous active day.  The window runs over one row per active day, so a
    visitor's group is bounded by the number of days, not by their hits.
    """
    days = events.groupBy("visitor_id", utc_date("timestamp").alias("day")).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    by_day = Window.partitionBy("visitor_id").orderBy("day")
    prev_day = F.lag("day").over(by_day)
    starts = prev_day.isNull() | (F.col("first_ts") > date_deadline(prev_day, grace))
    segs = days.withColumn("_start", starts.cast("int")).withColumn(
        "segment", F.sum("_start").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    last = F.max("segment").over(Window.partitionBy("visitor_id"))
    end = F.max("last_ts").over(Window.partitionBy("visitor_id", "segment"))
    return segs.select("visitor_id", "day", "segment", (F.col("segment") < last).alias("closed"), end.alias("segment_end"))


def backfill_sessions(
    events: DataFrame, grace: dt.timedelta = DEFAULT_GRACE, include_hits: bool = True, ended_before=None
) -> DataFrame:
    """Sessions that on-time daily runs with ``grace`` would write, in one pass.

    One row per segment and channel, with ``closed`` false for each
    visitor's last, still extendable, segment.  ``ended_before`` keeps only
    segments whose last hit on any channel is before that day.
    """
    segs = visitor_segments(events, grace).withColumnRenamed("visitor_id", "_visitor").withColumnRenamed("day", "_day")
    if ended_before is not None:
        segs = segs.where(F.col("segment_end") < _cutoff(ended_before))
    tagged = events.join(
        segs,
        events["visitor_id"].eqNullSafe(segs["_visitor"]) & (utc_date(events["timestamp"]) == segs["_day"]),
        "inner",
    ).drop("_visitor", "_day")
    out = tagged.groupBy("channel_id", "visitor_id", "segment").agg(
        *session_aggregates(include_hits), F.max("closed").alias("closed")
    )
    cols = SESSION_COLUMNS if include_hits else SESSION_COLUMNS[:-1]
    return out.select(*cols, "closed")


def long_open_sessions(events: DataFrame, min_days: int = 7, grace: dt.timedelta = DEFAULT_GRACE) -> DataFrame:
    """Backfilled sessions lasting more than ``min_days`` days."""
    s = backfill_sessions(events, grace, include_hits=False)
    span = F.unix_micros("end_time") - F.unix_micros("start_time")
    return s.where(span > F.lit(min_days * 86_400_000_000)).select(
        "channel_id",
        "visitor_id",
        "start_time",
        "end_time",
        F.floor(span / F.lit(86_400_000_000)).cast("int").alias("days"),
        "hit_count",
        "closed",
    )


def classify_arrivals(events: DataFrame, grace: dt.timedelta = DEFAULT_GRACE) -> DataFrame:
    """Label each event ``ahead``, ``on_time``, ``in_grace`` or ``late``.

    ``ahead``: stored on a UTC day before its event day; ``on_time``: the same
    day; ``in_grace``: by the deadline of its event time; otherwise ``late``.
    """
    from ..functions.time import deadline

    ts, ing = F.col("timestamp"), F.col("ingest_ts")
    cls = (
        F.when(ts.isNull(), F.lit(None).cast("string"))
        .when(utc_date(ing) < utc_date(ts), "ahead")
        .when(utc_date(ing) == utc_date(ts), "on_time")
        .when(ing <= deadline(ts, grace), "in_grace")
        .otherwise("late")
    )
    return events.withColumn("arrival_class", cls)



# Expected-result SQL (DuckDB dialect) for the closing rule at the default cutoff,
# with hits flattened to text so nested values compare exactly.
CLOSE_SESSIONS_FLAT_SQL = """
WITH input AS (
  SELECT * FROM page_views
  WHERE ingest_ts <= TIMESTAMPTZ '2026-03-16 02:00:00+00' AND "timestamp" IS NOT NULL
), seen AS (
  SELECT *, max("timestamp") OVER (PARTITION BY visitor_id) AS last_timestamp FROM input
)
SELECT channel_id, visitor_id, max(timezone_offset) AS timezone_offset,
       epoch_us(min("timestamp")) AS start_us, epoch_us(max("timestamp")) AS end_us,
       count(*) AS hit_count,
       string_agg(epoch_us("timestamp") || '|' || coalesce(url, '~') || '|' || coalesce(referrer_url, '~'), ' '
                  ORDER BY "timestamp" NULLS FIRST, url NULLS FIRST, referrer_url NULLS FIRST) AS hits
FROM seen WHERE last_timestamp < TIMESTAMPTZ '2026-03-16 00:00:00+00'
GROUP BY channel_id, visitor_id
"""
