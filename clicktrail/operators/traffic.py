"""Traffic and data-quality reports over stored page views.

All reports are single ``groupBy`` aggregations (partial aggregation runs
before the shuffle, so a hot channel or visitor is combined map-side) or a
ranking over already-aggregated rows.  NULL channel ids are groups like any
other; ids are compared as exact text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import epoch_day, day_slot, seconds_between, utc_date
from ..functions.urls import external_referrer, url_host, url_path, url_query, url_scheme
from ..operators.ranking import top_k_per_group
from ..operators.sessions import classify_arrivals
from ..schema import EVENT_COLUMNS, STORED_COLUMNS

WHITESPACE = " \t\n\r"


def _timed(events: DataFrame) -> DataFrame:
    return events.where(F.col("timestamp").isNotNull())


def _visitors() -> F.Column:
    return F.count_distinct("visitor_id")


def daily_channel_traffic(events: DataFrame) -> DataFrame:
    """Page views, distinct visitors and anonymous views per channel and day."""
    return (
        _timed(events)
        .groupBy("channel_id", utc_date("timestamp").alias("view_date"))
        .agg(
            F.count(F.lit(1)).alias("hits"),
            _visitors().alias("visitors"),
            F.count_if(F.col("visitor_id").isNull()).alias("anonymous_hits"),
        )
    )


def approx_daily_visitors(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``daily_channel_traffic`` with visitors estimated by HyperLogLog++.

    The sketch is a few kilobytes per group and merges map-side, so the cost
    no longer depends on how many distinct visitors a group has.
    """
    return (
        _timed(events)
        .groupBy("channel_id", utc_date("timestamp").alias("view_date"))
        .agg(F.count(F.lit(1)).alias("hits"), F.approx_count_distinct("visitor_id", rsd).alias("visitors"))
    )


def hourly_hits(events: DataFrame) -> DataFrame:
    """Hits and distinct visitors per channel in whole UTC hours."""
    return (
        _timed(events)
        .groupBy("channel_id", F.window("timestamp", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("hits"), _visitors().alias("visitors"))
        .select("channel_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "hits", "visitors")
    )


def sliding_hits(events: DataFrame) -> DataFrame:
    """Hits per channel in one-hour windows sliding every fifteen minutes."""
    return (
        _timed(events)
        .groupBy("channel_id", F.window("timestamp", "1 hour", "15 minutes").alias("w"))
        .agg(F.count(F.lit(1)).alias("hits"))
        .select("channel_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "hits")
    )


def top_pages(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed urls per channel and day (ties by url).

    Counts per url are combined map-side; the ranking is a salted two-stage
    top-k, so a busy channel-day with many distinct urls is spread over
    several tasks.
    """
    counts = (
        _timed(events)
        .where(F.col("url").isNotNull())
        .groupBy("channel_id", utc_date("timestamp").alias("view_date"), "url")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    ranked = top_k_per_group(
        counts, ["channel_id", "view_date"], [F.desc("hits"), F.asc("url")], k, F.xxhash64("url")
    )
    return ranked.select("channel_id", "view_date", "rank", "url", "hits")


def url_parts(events: DataFrame) -> DataFrame:
    """Scheme, host, path and query of every distinct url, with its views."""
    counts = events.where(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    return counts.select(
        "url",
        url_scheme("url").alias("scheme"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        url_query("url").alias("query"),
        "hits",
    )


def referrer_hosts(events: DataFrame) -> DataFrame:
    """External referrals per channel and referring host."""
    ext = events.withColumn("referrer_host", external_referrer()).where("referrer_host is not null")
    return ext.groupBy("channel_id", "referrer_host").agg(
        F.count(F.lit(1)).alias("referrals"), _visitors().alias("visitors")
    )


def offset_profile(events: DataFrame) -> DataFrame:
    """How stored client offsets are spread per channel (never applied)."""
    return events.groupBy("channel_id", "timezone_offset").agg(
        F.count(F.lit(1)).alias("hits"), _visitors().alias("visitors")
    )


def heavy_visitors(events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` visitors with the most page views.

    The per-visitor aggregate is combined map-side; the top ``k`` are then
    picked by a global ``orderBy().limit()``, which Spark runs as a per-task
    top-k followed by a merge of ``k`` rows per task.
    """
    per = (
        events.where(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_distinct("channel_id").alias("channels"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count_distinct(utc_date("timestamp")).alias("active_days"),
        )
    )
    top = per.orderBy(F.desc("hits"), F.asc("visitor_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("hits"), F.asc("visitor_id")))
    return top.select(
        rank.cast("int").alias("rank"), "visitor_id", "hits", "channels", "first_seen", "last_seen", "active_days"
    )


def id_variants(events: DataFrame) -> DataFrame:
    """Ids that differ from another id only by case or surrounding blanks."""
    parts = []
    for column in ("visitor_id", "channel_id"):
        raw = (
            events.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("hits"))
            .select(
                F.lit(column).alias("column_name"),
                F.lower(F.trim(F.col("raw_value"), F.lit(WHITESPACE))).alias("normalized"),
                "raw_value",
                "hits",
            )
        )
        parts.append(raw)
    ids = parts[0].unionByName(parts[1])
    shared = F.count(F.lit(1)).over(Window.partitionBy("column_name", "normalized"))
    return ids.withColumn("_n", shared).where(F.col("_n") >= 2).drop("_n")


def null_profile(events: DataFrame) -> DataFrame:
    """Rows per arrival day lacking each event field."""
    return events.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in EVENT_COLUMNS],
    )


def cross_channel_visitors(events: DataFrame) -> DataFrame:
    """Visitors seen on two or more channels."""
    known = events.where(F.col("visitor_id").isNotNull() & F.col("channel_id").isNotNull())
    per = known.groupBy("visitor_id", "channel_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per.groupBy("visitor_id")
        .agg(
            F.count(F.lit(1)).alias("channels"),
            F.sort_array(F.collect_list("channel_id")).alias("channel_list"),
            F.sum("n").alias("hits"),
        )
        .where(F.col("channels") >= 2)
    )


def returning_visitors(events: DataFrame) -> DataFrame:
    """Per channel, visitors active on two or more UTC days."""
    known = events.where(
        F.col("visitor_id").isNotNull() & F.col("channel_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    per = known.groupBy("channel_id", "visitor_id").agg(F.count_distinct(utc_date("timestamp")).alias("days"))
    return (
        per.groupBy("channel_id")
        .agg(F.count(F.lit(1)).alias("visitors"), F.count_if(F.col("days") >= 2).alias("returning"))
        .withColumn("share", F.col("returning") / F.col("visitors"))
    )


def _monday(day: F.Column) -> F.Column:
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, 7))


def weekly_cohort_retention(events: DataFrame) -> DataFrame:
    """Of visitors first seen in a week, how many are active in later weeks."""
    known = events.where(F.col("visitor_id").isNotNull() & F.col("timestamp").isNotNull())
    weeks = known.groupBy("visitor_id", _monday(utc_date("timestamp")).alias("week")).agg(F.count(F.lit(1)).alias("n"))
    first = F.min("week").over(Window.partitionBy("visitor_id"))
    tagged = weeks.withColumn("cohort_week", first).withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int")
    )
    active = tagged.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active"))
    sizes = active.where(F.col("week_offset") == 0).select("cohort_week", F.col("active").alias("cohort_size"))
    return (
        active.join(sizes, "cohort_week")
        .withColumn("rate", F.col("active") / F.col("cohort_size"))
        .select("cohort_week", "week_offset", "cohort_size", "active", "rate")
    )


def visitor_profile(events: DataFrame) -> DataFrame:
    """One behaviour summary per known visitor.

    The mean gap between consecutive hits is ``(last - first) / (n - 1)``
    over the timed hits, which needs no ordering of a visitor's events.
    """
    known = events.where(F.col("visitor_id").isNotNull())
    timed = F.col("timestamp").isNotNull()
    n_timed = F.count("timestamp")
    span = seconds_between(F.max("timestamp"), F.min("timestamp"))
    return known.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct(F.when(timed, utc_date("timestamp"))).alias("active_days"),
        F.count_distinct("channel_id").alias("channels"),
        F.count_distinct("url").alias("distinct_urls"),
        (F.count_if(F.col("referrer_url").isNull()) / F.count(F.lit(1))).alias("direct_share"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.when(n_timed >= 2, span / (n_timed - 1)).alias("mean_gap_seconds"),
    )


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Rows, distinct events, exact double inserts and later retries per channel and day.

    Two map-side combined aggregations (distinct stored rows, then distinct
    events) replace three separate distinct counts.
    """
    day = utc_date("timestamp").alias("view_date")
    stored = events.groupBy(*STORED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_event = stored.groupBy(*EVENT_COLUMNS).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    out = per_event.groupBy("channel_id", day).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("events"), F.sum("distinct_rows").alias("distinct_rows")
    )
    return out.select(
        "channel_id",
        "view_date",
        "rows",
        "events",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        (F.col("distinct_rows") - F.col("events")).alias("retries"),
    )


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per distinct event with its first arrival.

    Few events repeat, so counting them where they are read would hold nearly all
    rows of a file in memory.  They are dealt out by their columns before that.
    """
    return (
        events.repartition(*EVENT_COLUMNS)
        .groupBy(*EVENT_COLUMNS)
        .agg(F.min("ingest_ts").alias("ingest_ts"))
        .withColumn("ingest_date", utc_date("ingest_ts"))
        .select(*STORED_COLUMNS)
    )


def arrival_lag_profile(events: DataFrame, grace: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """Per arrival day and arrival class: rows and the largest lag."""
    lag = seconds_between("ingest_ts", "timestamp")
    return (
        classify_arrivals(events, grace)
        .groupBy("ingest_date", "arrival_class")
        .agg(F.count(F.lit(1)).alias("rows"), F.max(lag).alias("max_lag_seconds"))
    )


def arrival_day_slots(events: DataFrame) -> DataFrame:
    """Each storage day's epoch day number and alternating slot."""
    return (
        events.groupBy("ingest_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "ingest_date",
            epoch_day("ingest_date").alias("epoch_day"),
            day_slot("ingest_date").alias("slot"),
            day_slot("ingest_date", 1).alias("prev_slot"),
            "rows",
        )
    )


HEAVY_HITTER_COUNTERS = 1000


def _misra_gries(batches, counters: int):
    """Misra-Gries summary of one partition's (channel, url) pairs.

    After each batch, every channel keeps its ``counters`` largest urls, each
    reduced by the next largest count.  An estimate is then at most
    ``rows / (counters + 1)`` below the true count, and no more than
    ``counters`` urls per channel and one batch are ever held.
    """
    import pandas as pd

    held = pd.Series(dtype="int64")
    for pdf in batches:
        new = pdf.groupby(["channel_id", "url"], dropna=False, sort=False).size()
        both = pd.concat([held, new]) if len(held) else new
        largest = both.groupby(level=[0, 1], dropna=False, sort=False).sum().sort_values(ascending=False)
        channels = largest.groupby(level=0, dropna=False, sort=False)
        place = channels.cumcount()
        next_largest = largest.where(place == counters, 0).groupby(level=0, dropna=False, sort=False).transform("max")
        held = (largest - next_largest)[(place < counters) & (largest > next_largest)]
    if len(held):
        yield held.rename("est_hits").rename_axis(["channel_id", "url"]).reset_index()


def approx_top_pages(
    events: DataFrame, min_share: float = 0.01, floor_share: float = 0.005, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Heavy-hitter urls per channel, found with bounded memory per task.

    Every partition reduces its page views to a Misra-Gries summary of at
    most ``counters`` urls per channel; the summaries are summed per url, so
    an estimate is low by at most ``N / (counters + 1)`` for a channel of
    ``N`` views.  Reporting estimates of at least
    ``min_share - 1 / (counters + 1)`` of ``N`` (but above ``floor_share``)
    then includes every url with ``min_share`` of the views and none below
    ``floor_share``.  Too few counters to promise that are refused.
    """
    share = min_share - 1.0 / (counters + 1)
    if share <= floor_share:
        raise ValueError(f"{counters} counters can't tell shares of {min_share} from {floor_share}; use more")
    views = events.where(F.col("url").isNotNull()).select("channel_id", "url")
    summary = views.mapInPandas(
        lambda it: _misra_gries(it, counters), "channel_id string, url string, est_hits long"
    )
    est = summary.groupBy("channel_id", "url").agg(F.sum("est_hits").alias("est_hits"))
    totals = views.groupBy("channel_id").agg(F.count(F.lit(1)).alias("_n")).withColumnRenamed("channel_id", "_ch")
    return (
        est.join(totals, est["channel_id"].eqNullSafe(totals["_ch"]))
        .where(F.col("est_hits") >= F.col("_n") * F.lit(share))
        .select("channel_id", "url", "est_hits")
    )


def traffic_anomalies(events: DataFrame, days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Hours whose channel traffic departs from the same hour on the previous days.

    Hours without a hit count as zero between the channel's first and last hit.
    Only hours with a hit in the ``days`` days before can depart from their
    past, so each hour's count is handed on to the same hour of the days after
    it; no other hour is made, however far apart the hits of a channel are.
    """
    hourly = (
        events.where(F.col("timestamp").isNotNull() & F.col("channel_id").isNotNull())
        .groupBy("channel_id", F.window("timestamp", "1 hour").start.alias("hour"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    span = hourly.groupBy("channel_id").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    later = F.timestamp_micros(F.unix_micros("hour") + F.col("day") * F.lit(86_400_000_000))
    spread = hourly.select("channel_id", "hour", "hits", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("day"))
    before, today = F.col("day") > 0, F.col("day") == 0
    sums = spread.groupBy("channel_id", later.alias("window_start")).agg(
        F.coalesce(F.sum(F.when(today, F.col("hits"))), F.lit(0)).alias("hits"),
        F.coalesce(F.sum(F.when(before, F.col("hits"))), F.lit(0)).alias("_sum"),
        F.coalesce(F.sum(F.when(before, F.col("hits") * F.col("hits"))), F.lit(0)).alias("_squares"),
    )
    stats = sums.select(
        "channel_id", "window_start", "hits", (F.col("_sum") / days).alias("baseline_mean"),
        (F.sqrt(days * F.col("_squares") - F.col("_sum") * F.col("_sum")) / days).alias("baseline_sd"),
    )
    whole = F.unix_micros("window_start") - F.unix_micros("first") >= F.lit(days * 86_400_000_000)
    return stats.join(span, "channel_id").where(
        whole
        & (F.col("window_start") <= F.col("last"))
        & (F.col("baseline_sd") > 0)
        & (F.abs(F.col("hits") - F.col("baseline_mean")) > F.lit(sigmas) * F.col("baseline_sd"))
    ).select("channel_id", "window_start", "hits", "baseline_mean", "baseline_sd")


# Expected-result SQL (DuckDB dialect, tables registered as views by name) stating
# what the simple reports return; tests compare the Spark plans with them.
DAILY_CHANNEL_TRAFFIC_SQL = """
SELECT channel_id, CAST(timezone('UTC', "timestamp") AS DATE) AS view_date,
       count(*) AS hits, count(DISTINCT visitor_id) AS visitors,
       count(*) FILTER (WHERE visitor_id IS NULL) AS anonymous_hits
FROM page_views WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
"""

HOURLY_HITS_SQL = """
SELECT channel_id, time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS window_end,
       count(*) AS hits, count(DISTINCT visitor_id) AS visitors
FROM page_views WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
"""

NULL_PROFILE_SQL = """
SELECT ingest_date, count(*) AS rows,
       count(*) FILTER (WHERE channel_id IS NULL) AS null_channel_id,
       count(*) FILTER (WHERE visitor_id IS NULL) AS null_visitor_id,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE timezone_offset IS NULL) AS null_timezone_offset,
       count(*) FILTER (WHERE url IS NULL) AS null_url,
       count(*) FILTER (WHERE referrer_url IS NULL) AS null_referrer_url
FROM page_views GROUP BY 1
"""

OFFSET_PROFILE_SQL = """
SELECT channel_id, timezone_offset, count(*) AS hits, count(DISTINCT visitor_id) AS visitors
FROM page_views GROUP BY 1, 2
"""

ARRIVAL_DAY_SLOTS_SQL = """
SELECT ingest_date, CAST(ingest_date - DATE '1970-01-01' AS BIGINT) AS epoch_day,
       CAST(((ingest_date - DATE '1970-01-01') % 2 + 2) % 2 AS INTEGER) AS slot,
       CAST(((ingest_date - DATE '1970-01-01' + 1) % 2 + 2) % 2 AS INTEGER) AS prev_slot,
       count(*) AS rows
FROM page_views GROUP BY 1
"""

TOP_PAGES_SQL = """
SELECT channel_id, view_date, CAST(rank AS INTEGER) AS rank, url, hits FROM (
  SELECT channel_id, view_date, url, hits,
         row_number() OVER (PARTITION BY channel_id, view_date ORDER BY hits DESC, url) AS rank
  FROM (SELECT channel_id, CAST(timezone('UTC', "timestamp") AS DATE) AS view_date, url, count(*) AS hits
        FROM page_views WHERE "timestamp" IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 10
"""

DEDUPE_EVENTS_SQL = """
SELECT channel_id, visitor_id, "timestamp", timezone_offset, url, referrer_url,
       min(ingest_ts) AS ingest_ts, CAST(timezone('UTC', min(ingest_ts)) AS DATE) AS ingest_date
FROM page_views GROUP BY 1, 2, 3, 4, 5, 6
"""

RETURNING_VISITORS_SQL = """
SELECT channel_id, count(*) AS visitors, count(*) FILTER (WHERE days >= 2) AS returning,
       (count(*) FILTER (WHERE days >= 2)) / count(*) AS share
FROM (SELECT channel_id, visitor_id, count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) AS days
      FROM page_views
      WHERE visitor_id IS NOT NULL AND channel_id IS NOT NULL AND "timestamp" IS NOT NULL
      GROUP BY 1, 2)
GROUP BY 1
"""

CROSS_CHANNEL_VISITORS_SQL = """
SELECT visitor_id, count(DISTINCT channel_id) AS channels, list_sort(list(DISTINCT channel_id)) AS channel_list,
       count(*) AS hits
FROM page_views WHERE visitor_id IS NOT NULL AND channel_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT channel_id) >= 2
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT channel_id, view_date, count(*) AS rows,
       count(DISTINCT (channel_id, visitor_id, "timestamp", timezone_offset, url, referrer_url)) AS events,
       count(*) - count(DISTINCT (channel_id, visitor_id, "timestamp", timezone_offset, url, referrer_url, ingest_ts, ingest_date)) AS exact_repeats,
       count(DISTINCT (channel_id, visitor_id, "timestamp", timezone_offset, url, referrer_url, ingest_ts, ingest_date))
         - count(DISTINCT (channel_id, visitor_id, "timestamp", timezone_offset, url, referrer_url)) AS retries
FROM (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS view_date FROM page_views)
GROUP BY 1, 2
"""
