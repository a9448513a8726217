"""Finding and mending stored sessions that are wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hits import sorted_hits
from ..functions.time import utc_date
from ..schema import SESSION_COLUMNS, STORED_SESSION_COLUMNS


def repaired_sessions(sessions: DataFrame) -> DataFrame:
    """Stored sessions whose summary columns are taken anew from their hits; equal rows are kept once.

    Hits get their order by time, url and referrer back.  A session none of
    whose hits has a time has neither start, end nor day.
    """
    times = F.col("hits.timestamp")
    return sessions.withColumns(
        {
            "hits": sorted_hits("hits"), "hit_count": F.size("hits").cast("long"), "start_time": F.array_min(times),
            "end_time": F.array_max(times), "session_date": utc_date(F.array_min(times)),
        }
    ).select(STORED_SESSION_COLUMNS).distinct()


def session_corrections(stored: DataFrame, right: DataFrame) -> DataFrame:
    """What turns the ``stored`` sessions into the ``right`` ones: ``change`` and the session's columns.

    Equal rows pair off one to one, NULL with NULL.  Each stored row left over is
    to ``remove``, each right one to ``add``.  Both tables are read once and
    their rows counted together, so a repeated session costs one group.
    """
    both = stored.select(F.lit(1).alias("extra"), *SESSION_COLUMNS).unionAll(right.select(F.lit(-1), *SESSION_COLUMNS))
    left = both.groupBy(*SESSION_COLUMNS).agg(F.sum("extra").alias("extra")).where("extra != 0")
    change = F.when(F.col("extra") > 0, "remove").otherwise("add")
    return left.select(F.explode(F.array_repeat(change, F.abs("extra").cast("int"))).alias("change"), *SESSION_COLUMNS)
