"""What the text operators share: the tables they read, words, and cuts in the lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..runtime import fresh_folder


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def words(text: str | None) -> list[bytes]:
    """The text's words as UTF-8: runs without ASCII white space; none for a missing text.

    ``bytes.split`` separates at the blank and at U+0009 to U+000D and nowhere
    else, unlike ``str.split``, which also separates at other Unicode blanks.
    """
    return text.encode().split() if text else []


def stored(df: DataFrame, *by: str) -> DataFrame:
    """The same rows, written as a table under the shared checkpoint folder, in folders ``by`` these columns, and read again.

    Used where several steps read one result: it is computed once, a lost
    executor costs only the tasks it was running, and later joins know the
    table's true size, which a checkpoint does not tell them.
    """
    path = f"{fresh_folder(df.sparkSession, 'llm')}/rows"
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filter_texts(docs: DataFrame, passes: Callable[[list[str | None]], list[bool]]) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns; works on one Arrow batch at a time."""
    at = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(batch.column(at).to_pylist()), pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def numbered(rows: DataFrame, *order: Column | str) -> DataFrame:
    """``rows`` with ``at``, each row's place in the given order within its ``tree``, and ``n``, the rows of that tree.

    Ranges of rows are sorted apart, and each range starts where the counts of
    those before it end, so a tree of any size is spread over many tasks.  Rows
    that tie are numbered in any order.  The result reads from a stored table.
    """
    ids = F.monotonically_increasing_id()
    ties = rows.withColumn("_tie", ids)
    ordered = ties.repartitionByRange("tree", *order, "_tie").sortWithinPartitions("tree", *order, "_tie").drop("_tie")
    placed = stored(ordered.withColumn("_id", ids))
    ranges = placed.groupBy("tree", F.shiftright("_id", 33).alias("_range")).agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy("tree").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        F.col("tree").alias("_tree"), "_range", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(Window.partitionBy("tree")).alias("n"),
    )
    same = (F.col("tree") == F.col("_tree")) & (F.shiftright("_id", 33) == F.col("_range"))
    return placed.join(starts, same).withColumn("at", F.col("_id") + F.col("_shift")).drop("_id", "_tree", "_range", "_shift")
