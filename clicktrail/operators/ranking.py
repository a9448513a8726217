"""Exact top-k per group that never ranks a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 16


def top_k_per_group(
    df: DataFrame, groups: list[str], order: list[Column], k: int, salt_of: Column, buckets: int = SALT_BUCKETS
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, with a ``rank`` column.

    Each group is split into ``buckets`` parts by ``salt_of`` (a hash of the
    ranked item); the top ``k`` of every part are kept, and the final ranking
    runs over at most ``k * buckets`` rows per group.  Because every item
    lives in exactly one part, the overall top ``k`` is always among the
    kept rows, so the result is exact.
    """
    salted = df.withColumn("_salt", F.pmod(salt_of, F.lit(buckets)))
    first = F.row_number().over(Window.partitionBy(*groups, "_salt").orderBy(*order))
    kept = salted.withColumn("_r", first).where(F.col("_r") <= k).drop("_r", "_salt")
    final = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return kept.withColumn("rank", final.cast("int")).where(F.col("rank") <= k)
