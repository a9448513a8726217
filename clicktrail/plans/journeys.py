"""Reports on how visitors reach shops and move between them, over a folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import journeys as ops
from .sessions import history, page_views


def checkout_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.checkout_attribution(page_views(spark, base_dir))


def channel_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.channel_overlap(history(spark, base_dir))
