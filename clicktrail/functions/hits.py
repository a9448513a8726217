"""The nested hit record of a session and its ordering."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hit_struct() -> Column:
    """One hit: ``struct(timestamp, url, referrer_url)`` of an event row."""
    return F.struct(
        F.col("timestamp").alias("timestamp"),
        F.col("url").alias("url"),
        F.col("referrer_url").alias("referrer_url"),
    )


def ordered_hits() -> Column:
    """Aggregate: a group's hits by timestamp, then url, then referrer_url.

    Struct comparison is field by field with NULLs first, which is the
    tie-break order sessions promise.
    """
    return F.sort_array(F.collect_list(hit_struct()))


def sorted_hits(hits) -> Column:
    """The stored hits of a session re-sorted into canonical order."""
    return F.sort_array(F.col(hits) if isinstance(hits, str) else hits)
