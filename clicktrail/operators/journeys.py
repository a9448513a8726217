"""How visitors reach a shop and move between shops."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import DEFAULT_GRACE, utc_date
from ..functions.urls import external_referrer, url_path
from .sessions import visitor_segments


def with_last_referral(moments: DataFrame) -> DataFrame:
    """``moments`` (``channel_id, visitor_id, timestamp, host``) with ``referrer_host``: the latest ``host`` so far.

    Within a day a window carries the host on; from day to day only each day's
    last one is.  So not even a crawler's moments are sorted in one task, and no
    row meets all earlier ones.
    """
    who = ["channel_id", "visitor_id"]
    by_day = moments.withColumn("day", utc_date("timestamp"))
    so_far = Window.partitionBy(*who, "day").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = by_day.where("host is not null").groupBy(*who, "day").agg(F.max_by("host", "timestamp").alias("host"))
    days = by_day.select(*who, "day").distinct().join(last, [*who, "day"], "left")
    before = Window.partitionBy(*who).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select(*who, "day", F.last("host", ignorenulls=True).over(before).alias("earlier"))
    today = by_day.withColumn("today", F.last("host", ignorenulls=True).over(so_far))
    return today.join(earlier, [*who, "day"]).withColumn("referrer_host", F.coalesce("today", "earlier")).drop("day", "today", "earlier")


def checkout_attribution(events: DataFrame, path: str = "/checkout") -> DataFrame:
    """Checkouts by the outside site that last brought the visitor to that shop.

    A referral counts from its own moment on, however long ago it was; of
    several at one time the first host by name counts.  Hits of one visitor on
    one channel at one time are one checkout.  Without a referral the host is
    NULL.
    """
    known = events.where("channel_id is not null and visitor_id is not null and timestamp is not null")
    moments = known.groupBy("channel_id", "visitor_id", "timestamp").agg(
        F.min(external_referrer()).alias("host"), F.coalesce(F.bool_or(url_path("url") == path), F.lit(False)).alias("bought")
    )
    credited = with_last_referral(moments.where("bought or host is not null")).where("bought")
    visitors = credited.groupBy("channel_id", "referrer_host", "visitor_id").agg(F.count("*").alias("checkouts"))
    hosts = visitors.groupBy("channel_id", "referrer_host").agg(F.sum("checkouts").alias("checkouts"), F.count("*").alias("visitors"))
    share = F.col("checkouts") / F.sum("checkouts").over(Window.partitionBy("channel_id"))
    return hosts.withColumn("share", share)


def channel_overlap(events: DataFrame, grace: dt.timedelta = DEFAULT_GRACE) -> DataFrame:
    """For each pair of channels the visitors, and their segments, with hits on both.

    A hit on one channel holds a visitor's sessions open on all others, so these
    are the shops that do so for each other.  Hits are first reduced to the
    channels of each visitor's day; pairs are then formed within a segment's set
    of channels.  Hits without a channel still join segments.
    """
    days = events.where("channel_id is not null").select("channel_id", "visitor_id", utc_date("timestamp").alias("day")).distinct()
    segments = visitor_segments(events, grace).where("visitor_id is not null").select("visitor_id", "day", "segment")
    met = days.join(segments, ["visitor_id", "day"]).groupBy("visitor_id", "segment").agg(F.sort_array(F.collect_set("channel_id")).alias("channels"))
    first = met.where("size(channels) > 1").select("visitor_id", "channels", F.posexplode("channels").alias("at", "channel_a"))
    pairs = first.select("visitor_id", "channel_a", F.explode(F.expr("slice(channels, at + 2, size(channels))")).alias("channel_b"))
    visitors = pairs.groupBy("channel_a", "channel_b", "visitor_id").agg(F.count("*").alias("segments"))
    return visitors.groupBy("channel_a", "channel_b").agg(F.count("*").alias("visitors"), F.sum("segments").alias("segments"))
