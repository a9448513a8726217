"""Everything a folder's tables hold about one visitor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import use_utc
from ..sources.payloads import parse_payloads, spread_bodies
from ..sources.tables import read_table

# Each table with the column that dates its rows.
TRACE_TIMES = {"page_views": "ingest_ts", "pending_views": "ingest_ts", "session_history": "start_time", "visitor_labels": "labeled_at"}


def most_seen_visitor(sessions: DataFrame) -> str | None:
    """The visitor with the most sessions; of several the first by id."""
    counts = sessions.where("visitor_id is not null").groupBy("visitor_id").count()
    top = counts.orderBy(F.desc("count"), "visitor_id").first()
    return top and top.visitor_id


def body_traces(payloads: DataFrame, visitor_id: str) -> DataFrame:
    """Objects that name the visitor in any field, accepted or not, and malformed bodies that quote the id.

    Other objects of the same body belong to others and are left out.  Bodies
    without the id's characters are skipped before parsing; one with a backslash
    may spell it by escapes.
    """
    likely = payloads.where(F.contains("body", F.lit(visitor_id)) | F.contains("body", F.lit("\\")))
    elements = parse_payloads(spread_bodies(likely))
    fields = F.map_values(F.try_variant_get("element", "$", "map<string,variant>"))

    def names_visitor(value: Column) -> Column:
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string") == visitor_id)

    named = F.schema_of_variant("element").startswith("OBJECT") & F.exists(fields, lambda value: F.coalesce(names_visitor(value), F.lit(False)))
    quoted = F.contains("body", F.lit(f'"{visitor_id}"'))
    return elements.where(F.when(F.col("body").isNotNull(), quoted).otherwise(named)).select(
        F.lit("payloads").alias("table_name"), F.col("received_at").alias("trace_time"), F.coalesce("body", F.to_json("element")).alias("record")
    )


def export_visitor(spark: SparkSession, base_dir: str, visitor_id: str | None = None) -> DataFrame:
    """``table_name, trace_time, record`` of every stored trace of one visitor.

    Ids match exactly.  Without ``visitor_id`` it is the one with the most stored
    sessions; if there is none, nothing is found.
    """
    use_utc(spark)
    visitor_id = visitor_id or most_seen_visitor(read_table(spark, base_dir, "session_history"))
    found = body_traces(read_table(spark, base_dir, "payloads").where(F.lit(visitor_id is not None)), visitor_id or "")
    for table, time in TRACE_TIMES.items():
        rows = read_table(spark, base_dir, table).where(F.col("visitor_id") == F.lit(visitor_id))
        record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        found = found.union(rows.select(F.lit(table).alias("table_name"), F.col(time).alias("trace_time"), record.alias("record")))
    return found
