"""PageRank over the graph of observed referrer-to-page moves.

Edges are weighted by the number of page views from referrer ``a`` to page
``b`` (self-links dropped).  Pages are numbered first, so that a link is two numbers
and a weight.  Each step is one join of the rank table with the
edge table on the source page plus one aggregation on the target.  Up to
``SHARED_PAGES`` pages, the ranks go to the links, which then stay where they are.  Every few
steps the ranks are checkpointed to the session's checkpoint folder, so the
plan stays small and a lost executor costs a few steps at most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
#: Steps between checkpoints.
STEPS = 8
#: Pages whose ranks every task may hold, at 16 bytes each.
SHARED_PAGES = 2_000_000


def link_graph(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): distinct pages and weighted ``src -> dst`` moves."""
    urls = events.where(F.col("url").isNotNull()).select(F.col("url").alias("node"))
    refs = events.where(F.col("referrer_url").isNotNull()).select(F.col("referrer_url").alias("node"))
    nodes = urls.union(refs).distinct()
    moves = events.where(
        F.col("url").isNotNull() & F.col("referrer_url").isNotNull() & (F.col("url") != F.col("referrer_url"))
    )
    edges = moves.groupBy(F.col("referrer_url").alias("src"), F.col("url").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    return nodes, edges


def iterations_for(tol: float, damping: float = DAMPING) -> int:
    """Power iterations that bring the L1 error below ``tol``.

    Each PageRank step contracts the L1 distance to the fixed point by the
    damping factor, and the start is at most 2 away, so ``2 * d**k < tol``
    bounds the error without comparing successive rank tables.
    """
    return max(1, math.ceil(math.log(tol / 2.0) / math.log(damping)))


def passed_on(links: DataFrame, ranks: DataFrame, pages: int, damping: float = DAMPING) -> DataFrame:
    """What each link (``src_id, dst_id, p``) passes of its source's rank to its target."""
    known = F.broadcast(ranks) if pages <= SHARED_PAGES else ranks
    return links.join(known, F.col("src_id") == F.col("id")).select("dst_id", (damping * F.col("rank") * F.col("p")).alias("rank"))


def page_rank(events: DataFrame, damping: float = DAMPING, tol: float = 1e-9) -> DataFrame:
    """Stationary PageRank of every page; ranks sum to 1.

    Pages without outgoing links spread their rank evenly, as the random jump
    does, so they only scale the result: the ranks are computed without them
    and divided by their sum at the end.  Starting from the jump alone, ranks
    only grow, so the growth of their sum bounds the distance to the fixed
    point, and the steps stop once that is below ``tol``.
    """
    nodes, edges = link_graph(events)
    nodes = nodes.select("node", F.monotonically_increasing_id().alias("id")).checkpoint()
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out"))
    links = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    for end in ("src", "dst"):
        links = links.join(nodes.select(F.col("node").alias(end), F.col("id").alias(f"{end}_id")), end).drop(end)
    links = links.checkpoint().persist()
    jump = nodes.select("id", F.lit((1.0 - damping) / max(n, 1)).alias("rank"))
    ranks, total = jump, 1.0 - damping
    left = damping**STEPS / (1.0 - damping**STEPS)  # growth still to come, as a share of the last steps' growth
    for _ in range(0, iterations_for(tol * (1.0 - damping) / 2, damping), STEPS):
        for _ in range(STEPS):
            ranks = jump.union(passed_on(links, ranks, n, damping)).groupBy("id").agg(F.sum("rank").alias("rank"))
        ranks = ranks.checkpoint()
        before, total = total, ranks.agg(F.sum("rank")).first()[0] or 1.0
        if 2 * (total - before) * left <= tol * total:
            break
    links.unpersist()
    return ranks.join(nodes, "id").select(F.col("node").alias("url"), (F.col("rank") / total).alias("rank"))
