"""Mixing the sources of a text collection to target shares of its words.

Each document is taken zero, one or two times.  Entropy balancing (Hainmueller
2012) chooses the rates: of all rates whose expected words meet every source's
target, those that differ least from the rates one would take without targets.
The dual of this convex problem has one unknown for each source, by which the
odds of its documents are tilted exponentially.  Newton's method finds them all at
once; each step is one aggregation over all documents.

The rates are then rounded into copies, larger documents first, and each
document makes up for what those before it have left over.  So the words taken
miss a target by about one short document for each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, numbered, stored

#: A document is taken this often at most.
MOST_COPIES = 2
#: Sources weigh so much in turn, in the order of their names.
WEIGHTS = (3.0, 1.0, 2.0)
#: The words of the mix, as a share of those of the collection.
SHARE = 1.5
#: Documents that are rounded in one group, on average; each group ends with its shortest.
GROUP = 2000
#: Newton steps at most, how near to its target each source gets, and the farthest tilt; beyond it no rate changes.
STEPS, CLOSE, FAR = 100, 1e-9, 50.0


def word_count(text: Column | str) -> Column:
    """Runs without ASCII white space; none in a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_key(source: Column | str) -> Column:
    """A name that sorts by code point, missing ones last, and is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("~"))


def targets(sources: DataFrame, words: float) -> DataFrame:
    """``sources`` (``key, weight, source_size``) with ``target``: ``words`` shared by weight.

    No target exceeds ``MOST_COPIES`` times its source's size; what is over goes
    to the other sources by weight.  If all of them together are too small, each
    has that size as its target.
    """
    most, full, known = F.col("source_size") * float(MOST_COPIES), F.lit(False), 0
    while True:
        taken, weight = sources.agg(F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            return sources.withColumn("target", most)
        share = F.col("weight") * ((words - taken) / weight)
        full = share >= most
        if (found := sources.where(full).count()) == known:
            return sources.withColumn("target", F.least(share, most))
        known = found


def tilts(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``key, tilt``: what to add to the log odds of a source's documents so that their words meet its ``target``.

    ``docs`` has ``key, size, prior``; ``prior`` is the log odds without targets.
    Documents that agree in both are summed up first.  A step that would leave
    the known bounds of a tilt halves them instead, so the search always ends.
    """
    cells = stored(docs.groupBy("key", "prior").agg(F.sum("size").alias("size")).where("size > 0"))
    open_ = sources.where((F.col("target") > 0) & (F.col("target") < MOST_COPIES * F.col("source_size")))
    now = open_.select("key", "target", F.lit(0.0).alias("tilt"), F.lit(-FAR).alias("low"), F.lit(FAR).alias("high"))
    share = 1 / (1 + F.exp(-F.col("prior") - F.col("tilt")))
    gap = F.col("target") - F.col("words")
    newton = F.col("tilt") + F.try_divide(gap, F.col("slope"))
    for _ in range(STEPS):
        sums = cells.join(now, "key").groupBy("key", *now.columns[1:]).agg(
            F.sum(MOST_COPIES * F.col("size") * share).alias("words"), F.sum(MOST_COPIES * F.col("size") * share * (1 - share)).alias("slope")
        )
        moved = sums.select(
            "key", "target", "tilt", newton.alias("newton"), (F.abs(gap) <= CLOSE * F.col("target")).alias("met"),
            F.when(gap > 0, F.col("tilt")).otherwise(F.col("low")).alias("low"), F.when(gap > 0, F.col("high")).otherwise(F.col("tilt")).alias("high"),
        )
        inside = F.when((F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton"))
        tilt = F.when(F.col("met"), F.col("tilt")).otherwise(F.coalesce(inside, (F.col("low") + F.col("high")) / 2))
        step = stored(moved.select("key", "target", tilt.alias("tilt"), "low", "high", "met"))
        now = step.drop("met")
        if step.where("not met").isEmpty():
            break
    return now.select("key", "tilt")


def rounded(rows: DataFrame) -> DataFrame:
    """``rows`` with whole ``copies`` for their ``rate``; they come grouped by ``key, part``, large ``size`` first."""
    schema = rows.withColumn("copies", F.lit(0).cast("long")).schema
    where = [rows.columns.index(c) for c in ("key", "part", "size", "rate")]

    def round_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, left = None, 0.0
        for batch in batches:
            copies = []
            for key, part, size, rate in zip(*(batch.column(i).to_pylist() for i in where), strict=True):
                if group != (key, part):
                    group, left = (key, part), 0.0
                wanted = rate + left / size if size else rate
                copies.append(min(max(int(wanted + 0.5), 0), MOST_COPIES))
                left += (rate - copies[-1]) * size
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(copies, pa.int64())], schema.names)

    return rows.mapInArrow(round_all, schema)


def mix(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, key, size, prior``) with ``source_size, target, rate, copies``.

    ``sources`` has ``key, docs, source_size, target``.  A document without words
    changes no sum; its copies follow its rate.  Documents are dealt to groups by
    ``doc_id``, so reruns agree; rows that share one are in the same group.
    """
    known = sources.join(tilts(docs, sources), "key", "left").select(
        "key", "source_size", "target", F.coalesce("tilt", F.lit(0.0)).alias("tilt"), F.ceil(F.col("docs") / GROUP).alias("parts")
    )
    full = F.col("target") >= MOST_COPIES * F.col("source_size")
    rate = F.when(full, float(MOST_COPIES)).otherwise(MOST_COPIES / (1 + F.exp(-F.col("prior") - F.col("tilt"))))
    part = F.pmod(F.xxhash64("doc_id"), "parts")
    rows = docs.join(stored(known), "key").select(*docs.columns, "source_size", "target", rate.alias("rate"), part.alias("part"))
    return rounded(rows.repartition("key", "part").sortWithinPartitions("key", "part", F.desc("size"), "doc_id")).drop("part")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``doc_id, size, source_size, target, taken, copies`` for every row of ``docs`` (``doc_id, source, text``).

    ``size`` is a text's words, ``taken`` those of all its copies.  Sources take the
    ``weights`` in turn, in the order of their names by code point; documents
    without a source are one, the last.  An empty table has no rows.
    """
    sized = stored(docs.select("doc_id", source_key("source").alias("key"), word_count("text").alias("size"), F.lit(0.0).alias("prior")))
    sources = sized.groupBy("key").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
    cycle = F.array(*map(F.lit, weights))
    turns = numbered(sources.withColumn("tree", F.lit(0)), "key").withColumn("weight", F.get(cycle, (F.col("at") % len(weights)).cast("int")))
    words = share * (sized.agg(F.sum("size")).first()[0] or 0)
    found = mix(sized, stored(targets(turns.select("key", "docs", "source_size", "weight"), words)))
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the mix takes each document of a folder."""
    return mix_sources(documents(spark, base_dir))
