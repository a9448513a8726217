"""Reports over the stored session table.

Consumers read sessions through ``committed_sessions``: only rows of runs
that finished, each written row once.  The run log has one row per run
attempt, so the finished run dates it yields are bounded by the number of
days and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hits import sorted_hits
from ..functions.time import seconds_between, utc_date
from ..functions.urls import url_path
from .ranking import top_k_per_group
from ..schema import STORED_SESSION_COLUMNS


def finished_runs(runs: DataFrame) -> DataFrame:
    """Distinct run dates that have a finished attempt."""
    return runs.where(F.col("finished_at").isNotNull()).select("run_date").distinct()


def committed_sessions(sessions: DataFrame, runs: DataFrame) -> DataFrame:
    """Session rows of finished runs, identical rows counted once."""
    done = F.broadcast(finished_runs(runs))
    return sessions.join(done, "run_date", "left_semi").select(*STORED_SESSION_COLUMNS).dropDuplicates()


def sessions_per_channel_day(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("channel_id", "session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.size("hits")).cast("long").alias("hits"),
        F.count_distinct("visitor_id").alias("visitors"),
    )


def bounce_rate(sessions: DataFrame) -> DataFrame:
    return (
        sessions.groupBy("channel_id", "session_date")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.size("hits") == 1).alias("bounces"))
        .withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))
    )


def _ranked_pages(sessions: DataFrame, hit: Column, k: int) -> DataFrame:
    with_hits = sessions.where(F.size("hits") > 0)
    counts = with_hits.groupBy("channel_id", hit.getField("url").alias("url")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    totals = with_hits.groupBy("channel_id").agg(F.count(F.lit(1)).alias("_total")).withColumnRenamed(
        "channel_id", "_ch"
    )
    top = top_k_per_group(
        counts, ["channel_id"], [F.desc("sessions"), F.asc_nulls_first("url")], k, F.xxhash64("url")
    )
    return top.join(totals, top["channel_id"].eqNullSafe(totals["_ch"])).select(
        "channel_id",
        "rank",
        "url",
        "sessions",
        (F.col("sessions") / F.col("_total")).alias("share"),
    )


def landing_pages(sessions: DataFrame, k: int = 20) -> DataFrame:
    """Most common first pages per channel; the first hit is the smallest
    by (timestamp, url, referrer_url), NULLs first, whatever the stored order."""
    return _ranked_pages(sessions, F.array_min("hits"), k)


def exit_pages(sessions: DataFrame, k: int = 20) -> DataFrame:
    """Most common last pages per channel (largest hit, NULLs ordered first)."""
    return _ranked_pages(sessions, F.array_max("hits"), k)


def _durations(sessions: DataFrame, *keys: str) -> DataFrame:
    timed = sessions.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    return timed.select(*(keys or ["channel_id"]), seconds_between("end_time", "start_time").alias("duration"))


# Value buckets per doubling of |value| in exact_quantiles: ~1.1% wide.
BUCKETS_PER_DOUBLING = 64


def _value_bucket(v: Column) -> Column:
    """Monotone bucket of a value, logarithmic in its magnitude."""
    mag = F.floor(F.log2(F.lit(1.0) + F.abs(v)) * F.lit(BUCKETS_PER_DOUBLING))
    return (F.signum(v) * mag).cast("long")


def exact_quantiles(df: DataFrame, key: str, value: str, qs: dict[str, float]) -> DataFrame:
    """Nearest-rank quantiles per group without sorting a group in one task.

    For quantile ``q`` of a group of ``n`` values the answer is the value of
    rank ``ceil(q * n)``.  Values are counted per distinct value (map-side
    combined) and per logarithmic bucket; cumulative counts over the buckets
    (a few thousand per group at most) locate the bucket holding each rank,
    and only that bucket's distinct values are ordered to find the value.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c")).withColumn("_b", _value_bucket(F.col(value)))
    buckets = counts.groupBy(key, "_b").agg(F.sum("_c").alias("_bc"))
    running = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = buckets.select(
        key,
        "_b",
        (F.sum("_bc").over(running) - F.col("_bc")).alias("_before"),
        F.sum("_bc").over(running).alias("_cum"),
        F.sum("_bc").over(Window.partitionBy(key)).alias("_n"),
    )
    targets = None
    for name, q in qs.items():
        rank = F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(q)))
        t = cum.where((F.col("_before") < rank) & (rank <= F.col("_cum"))).select(
            F.col(key).alias("_key"), F.col("_b").alias("_tb"), F.lit(name).alias("_q"),
            (rank - F.col("_before")).alias("_within"), "_n",
        )
        targets = t if targets is None else targets.unionByName(t)
    inside = counts.join(targets, counts[key].eqNullSafe(targets["_key"]) & (counts["_b"] == targets["_tb"]))
    in_bucket = Window.partitionBy("_key", "_q").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = (
        inside.withColumn("_cc", F.sum("_c").over(in_bucket))
        .where(F.col("_cc") >= F.col("_within"))
        .groupBy("_key", "_q")
        .agg(F.min(value).alias("_v"), F.max("_n").alias("_n"))
    )
    return picked.groupBy(F.col("_key").alias(key)).agg(
        F.max("_n").alias("sessions"), *[F.max(F.when(F.col("_q") == name, F.col("_v"))).alias(name) for name in qs]
    )


def session_duration_stats(sessions: DataFrame) -> DataFrame:
    """Mean, nearest-rank median and 90th percentile, and maximum session length."""
    d = _durations(sessions)
    basic = d.groupBy("channel_id").agg(F.avg("duration").alias("mean_seconds"), F.max("duration").alias("max_seconds"))
    qs = exact_quantiles(d, "channel_id", "duration", {"p50_seconds": 0.5, "p90_seconds": 0.9})
    b = basic.withColumnRenamed("channel_id", "_ch")
    return qs.join(b, qs["channel_id"].eqNullSafe(b["_ch"])).select(
        "channel_id", "sessions", "mean_seconds", "p50_seconds", "p90_seconds", "max_seconds"
    )


def session_length_by_segment(sessions: DataFrame, segments: DataFrame) -> DataFrame:
    """Sessions, visitors and exact length quantiles of each behaviour segment (``visitor_id, segment``).

    Sessions of visitors without a segment, cookie-less ones among them, are
    the segment NULL.
    """
    own = segments.where("visitor_id is not null").select("visitor_id", "segment")
    lengths = _durations(sessions.join(own, "visitor_id", "left"), "segment", "visitor_id")
    visitors = lengths.groupBy("segment", "visitor_id").agg(F.count("*").alias("n"), F.sum("duration").alias("total"))
    basic = visitors.groupBy(F.col("segment").alias("_segment")).agg(
        F.count("visitor_id").alias("visitors"), (F.sum("total") / F.sum("n")).alias("mean_seconds")
    )
    quantiles = exact_quantiles(lengths, "segment", "duration", {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99})
    return quantiles.join(basic, F.col("segment").eqNullSafe(F.col("_segment"))).select(
        "segment", "visitors", "sessions", "mean_seconds", "p50_seconds", "p90_seconds", "p99_seconds"
    )


def approx_duration_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile from a mergeable quantile sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group; its
    rank error is at most ``n / accuracy``.
    """
    d = _durations(sessions)
    p = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (
        d.groupBy("channel_id")
        .agg(F.count(F.lit(1)).alias("sessions"), p.alias("_p"))
        .select(
            "channel_id",
            "sessions",
            F.col("_p")[0].alias("p50_seconds"),
            F.col("_p")[1].alias("p90_seconds"),
            F.col("_p")[2].alias("p99_seconds"),
        )
    )


def explode_hits(sessions: DataFrame) -> DataFrame:
    """One row per stored hit with its 1-based position."""
    return sessions.select(
        "run_date", "channel_id", "visitor_id", "start_time", F.posexplode("hits").alias("_pos", "_hit")
    ).select(
        "run_date",
        "channel_id",
        "visitor_id",
        "start_time",
        (F.col("_pos") + 1).cast("int").alias("hit_index"),
        F.col("_hit.timestamp").alias("timestamp"),
        F.col("_hit.url").alias("url"),
        F.col("_hit.referrer_url").alias("referrer_url"),
    )


def _session_key() -> Column:
    return F.struct("run_date", "channel_id", "visitor_id", "start_time")


def _url_steps(sessions: DataFrame) -> DataFrame:
    """Each session's urls in canonical hit order."""
    return sessions.select(
        "channel_id",
        _session_key().alias("_sid"),
        F.transform(sorted_hits("hits"), lambda h: h["url"]).alias("_urls"),
    )


def _pairs(sessions: DataFrame) -> DataFrame:
    """Each url with the one after it, a row a pair; the last url of a session has none."""
    following = F.arrays_zip(F.col("_urls").alias("from_url"), F.slice("_urls", 2, F.size("_urls")).alias("to_url"))
    pairs = _url_steps(sessions).select("channel_id", "_sid", F.inline(following).alias("from_url", "to_url"))
    return pairs.where(F.col("from_url").isNotNull() & F.col("to_url").isNotNull())


def page_transitions(sessions: DataFrame) -> DataFrame:
    """Consecutive page pairs inside sessions, per channel."""
    per_session = _pairs(sessions).groupBy("channel_id", "from_url", "to_url", "_sid").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_session.groupBy("channel_id", "from_url", "to_url").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("sessions")
    )


def next_page_markov(sessions: DataFrame) -> DataFrame:
    """Most likely next page of every page, pooled over channels.

    One aggregation over (from, to) counts: the winner is the smallest
    ``(-count, to_url)`` struct, so ties go to the smaller url.
    """
    counts = _pairs(sessions).groupBy("from_url", "to_url").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("to_url").alias("to_url")))
    return (
        counts.groupBy("from_url")
        .agg(best.alias("_b"), F.sum("n").alias("_total"))
        .select(
            "from_url",
            F.col("_b.to_url").alias("next_url"),
            (-F.col("_b.neg")).alias("transitions"),
            ((-F.col("_b.neg")) / F.col("_total")).alias("probability"),
        )
    )


def frequent_paths(sessions: DataFrame, min_share: float = 0.005, min_support: int = 2) -> DataFrame:
    """Runs of 2 to 4 consecutive urls that many sessions follow.

    Each hit starts one path of each length, and a session's repeats of a path
    are removed after the hits have become rows, so the work grows with the
    number of hits, also in very long sessions.
    """
    threshold = max(min_support, min_share * sessions.count())
    urls, n = F.col("_urls"), F.size("_urls")
    ahead = F.arrays_zip(*[F.slice(urls, i + 1, n).alias(f"u{i}") for i in range(4)])
    hits = _url_steps(sessions).select("_sid", F.inline(ahead).alias("u0", "u1", "u2", "u3"))
    starts = F.array(*[F.array(*[f"u{i}" for i in range(length)]) for length in (2, 3, 4)])
    # Past the session's end, and where a url is missing, there is no path.
    paths = hits.select("_sid", F.explode(starts).alias("path")).where(~F.exists("path", lambda u: u.isNull()))
    return (
        paths.distinct()
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") >= F.lit(threshold))
        .select("path", F.size("path").cast("int").alias("length"), "support")
    )


def frequent_page_sets(sessions: DataFrame, min_share: float = 0.01, min_support: int = 2, max_size: int = 3) -> DataFrame:
    """Sets of 1 to ``max_size`` urls viewed together in many sessions.

    Uses Spark ML's parallel FP-growth over each session's distinct urls.
    """
    from pyspark.ml.fpm import FPGrowth

    total = sessions.count()
    threshold = max(min_support, min_share * total)
    baskets = sessions.select(
        F.array_distinct(F.filter(F.transform("hits", lambda h: h["url"]), lambda u: u.isNotNull())).alias("items")
    ).where(F.size("items") > 0)
    if total == 0:
        return baskets.select(F.col("items"), F.lit(0).alias("size"), F.lit(0).cast("long").alias("support")).limit(0)
    model = FPGrowth(itemsCol="items", minSupport=max(threshold - 0.5, 0.5) / total, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets
    return sets.where((F.size("items") <= max_size) & (F.col("freq") >= F.lit(threshold))).select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"), F.col("freq").alias("support")
    )


_PRODUCT = "/product/"


def checkout_funnel(sessions: DataFrame) -> DataFrame:
    """Sessions that view a product, reach the cart and reach checkout."""
    paths = F.transform("hits", lambda h: url_path(h["url"]))
    s = sessions.select("channel_id", "session_date", paths.alias("_paths"))
    return s.groupBy("channel_id", "session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.exists("_paths", lambda p: p.startswith(_PRODUCT))).alias("product_sessions"),
        F.count_if(F.exists("_paths", lambda p: p == "/cart")).alias("cart_sessions"),
        F.count_if(F.exists("_paths", lambda p: p == "/checkout")).alias("checkout_sessions"),
    )


def midnight_spanning_sessions(sessions: DataFrame) -> DataFrame:
    timed = sessions.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    days = F.datediff(utc_date("end_time"), utc_date("start_time"))
    return timed.groupBy("channel_id", "session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(days > 0).alias("spanning"),
        F.greatest(F.max(days), F.lit(0)).cast("int").alias("max_days"),
    )


def session_integrity_check(sessions: DataFrame) -> DataFrame:
    """Rows whose summary columns contradict their hits, with the problems found."""
    times, n = F.col("hits.timestamp"), F.size("hits")
    # Each time next to the one after it; the last has none.
    unordered = F.exists(F.zip_with(times, F.slice(times, 2, n), lambda a, b: a > b), lambda late: late)
    checks = [
        ("count", ~F.col("hit_count").eqNullSafe(n.cast("long"))),
        ("start", ~F.col("start_time").eqNullSafe(F.array_min(times))),
        ("end", ~F.col("end_time").eqNullSafe(F.array_max(times))),
        ("date", ~F.col("session_date").eqNullSafe(utc_date("start_time"))),
        ("order", F.coalesce(unordered, F.lit(False))),
    ]
    problems = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks]), lambda p: p.isNotNull())
    return (
        sessions.select("run_date", "channel_id", "visitor_id", "start_time", "hit_count", problems.alias("problems"))
        .where(F.size("problems") > 0)
    )


def sample_sessions(sessions: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each session independently with probability ``fraction``.

    The decision is a hash of the session key and the seed, so the same
    seed gives the same sample however the table is partitioned.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), "run_date", "channel_id", "visitor_id", "start_time"), F.lit(buckets))
    return sessions.where(h < F.lit(int(round(fraction * buckets))))


def run_log_gaps(runs: DataFrame) -> DataFrame:
    """Status of every calendar day between the first and last logged run."""
    per_day = runs.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("attempts"), F.count("finished_at").alias("_finished")
    )
    span = runs.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("run_date"))
    joined = days.join(per_day, "run_date", "left")
    status = (
        F.when(F.col("_finished") > 0, "finished").when(F.col("attempts") > 0, "stopped").otherwise("missing")
    )
    return joined.select(
        "run_date", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), status.alias("status")
    )


# Expected-result SQL (DuckDB dialect) for the flat session reports.
COMMITTED_SESSIONS_VIEW_SQL = """
SELECT DISTINCT s.* FROM session_history s
WHERE s.run_date IN (SELECT run_date FROM rollover_runs WHERE finished_at IS NOT NULL)
"""

SESSIONS_PER_CHANNEL_DAY_SQL = f"""
SELECT channel_id, session_date, count(*) AS sessions, CAST(sum(len(hits)) AS BIGINT) AS hits,
       count(DISTINCT visitor_id) AS visitors
FROM ({COMMITTED_SESSIONS_VIEW_SQL}) GROUP BY 1, 2
"""

BOUNCE_RATE_SQL = f"""
SELECT channel_id, session_date, count(*) AS sessions,
       count(*) FILTER (WHERE len(hits) = 1) AS bounces,
       (count(*) FILTER (WHERE len(hits) = 1)) / count(*) AS bounce_rate
FROM ({COMMITTED_SESSIONS_VIEW_SQL}) GROUP BY 1, 2
"""

RUN_LOG_GAPS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS run_date
  FROM range((SELECT min(run_date) FROM rollover_runs), (SELECT max(run_date) FROM rollover_runs) + 1, INTERVAL 1 DAY) t(d)
)
SELECT d.run_date, count(r.run_date) AS attempts,
       CASE WHEN count(r.finished_at) > 0 THEN 'finished' WHEN count(r.run_date) > 0 THEN 'stopped' ELSE 'missing' END AS status
FROM days d LEFT JOIN rollover_runs r ON r.run_date = d.run_date GROUP BY 1
"""
