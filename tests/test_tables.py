import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktrail.operators.graph import page_rank, passed_on
from clicktrail.schema import REJECT_SCHEMA, STORED_SESSION_SCHEMA
from clicktrail.sources.tables import Dataset

from .helpers import DAY_T, DAY_Y, at, events
from .test_sessions import midnight_scenario


@pytest.fixture()
def dataset(spark):
    return Dataset(spark, tempfile.mkdtemp(prefix="clicktrail-ds-")).create()


def test_empty_pending_clears_earlier_attempt(spark, dataset):
    ev = events(spark, [("c", "v", at(DAY_T, 1), 0, "/a", None)])
    dataset.write_pending(ev, DAY_T)
    assert dataset.pending().count() == 1
    dataset.write_pending(ev.limit(0), DAY_T)
    assert dataset.pending().count() == 0


def test_expire_and_erase(spark, dataset):
    ev = midnight_scenario(spark)
    dataset.append_by_arrival_day(ev.drop("ingest_date"))
    dataset.expire_event_days(DAY_T)
    dataset.expire_event_days(DAY_T)
    assert dataset.events().count() == 46
    report = dict((t, (a, b)) for t, a, b in dataset.erase_visitor("t3"))
    assert report["page_views"] == (17, 29)
    assert dataset.events().where(F.col("visitor_id") == "t3").count() == 0


def test_load_by_event_day(spark, dataset):
    rows = [("c", "v", at(DAY_Y, 5), 0, "/a", None, at(DAY_T, 9)), ("c", "v", None, 0, "/b", None, at(DAY_T, 9))]
    dataset.append_by_event_day(events(spark, rows).select("channel_id", "visitor_id", "timestamp", "timezone_offset", "url", "referrer_url"))
    out = dataset.events().collect()
    assert len(out) == 1 and out[0].ingest_date == DAY_Y and out[0].ingest_ts == out[0].timestamp


def test_ranks_go_to_the_links(spark, capsys):
    links = spark.range(100).selectExpr("id as src_id", "id + 1 as dst_id", "1D as p").checkpoint()
    ranks = spark.range(101).selectExpr("id", "0.5D as rank").checkpoint()
    passed_on(links, ranks, 101).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_page_rank_matches_power_iteration(spark):
    pairs = [("/a", "/b"), ("/a", "/c"), ("/b", "/c"), ("/c", "/a"), ("/d", "/c"), ("/a", "/b"), ("/e", "/e")]
    rows = [("c", "v", at(DAY_Y, 1), 0, dst, src) for src, dst in pairs] + [("c", "v", at(DAY_Y, 2), 0, "/f", None)]
    got = {r.url: r.rank for r in page_rank(events(spark, rows), tol=1e-12).collect()}
    nodes = sorted(got)
    idx = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for src, dst in pairs:
        if src != dst:
            w[idx[src], idx[dst]] += 1
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    rank = np.full(n, 1 / n)
    for _ in range(2000):
        rank = 0.15 / n + 0.85 * (rank @ p + rank[out == 0].sum() / n)
    assert max(abs(got[u] - rank[idx[u]]) for u in nodes) < 1e-10
    assert abs(sum(got.values()) - 1) < 1e-9


def test_erasure_covers_batches_rejects_and_rows_without_a_day(spark, dataset):
    own, other = ("c", "gone", at(DAY_Y, 5), 0, "/a", None), ("c", "stays", at(DAY_Y, 6), 0, "/a", None)
    dataset.append_by_arrival_day(events(spark, [own, own, other]).drop("ingest_date"))
    rejects = spark.createDataFrame(  # made up for the test
        [(1, 0, '{"visitor_id":"gone"}', "bad_timestamp", at(DAY_Y, 7)), (2, 0, '{"visitor_id":"stays"}', "bad_timestamp", at(DAY_Y, 7))],
        REJECT_SCHEMA,
    )
    dataset.write_arrival_batch(events(spark, [own, other]), rejects, DAY_T)
    dataset.append_rejects(rejects)
    sessions = [("c", v, 0, None, None, 0, [], None, DAY_Y) for v in ("gone", "stays")]
    dataset.import_tables(sessions=spark.createDataFrame(sessions, STORED_SESSION_SCHEMA))
    dataset.import_tables(sessions=spark.createDataFrame([("c", "gone", 0, None, None, 0, [], None, DAY_T)], STORED_SESSION_SCHEMA))
    assert dataset.erase_visitor("gone") == [("page_views", 3, 2), ("pending_views", 0, 0), ("session_history", 2, 1)]
    for table in (dataset.events(), dataset.arrivals(), dataset.sessions()):
        assert [r.visitor_id for r in table.collect()] == ["stays"]
    for table in (dataset.rejects(), dataset.batch_rejects()):
        assert [r.payload_id for r in table.collect()] == [2]


def test_rows_without_a_day_are_stored(spark, dataset):
    rows = [("c", "v", at(DAY_Y, 5), 0, "/a", None, None), ("c", "v", at(DAY_Y, 5), 0, "/a", None, at(DAY_Y, 5))]
    dataset.append_by_arrival_day(events(spark, rows).drop("ingest_date"))
    assert {r.ingest_date for r in dataset.events().collect()} == {None, DAY_Y}


def test_a_long_day_is_appended_as_several_files(spark, dataset):
    """So that a run, which reads a day or two, keeps all cores busy."""
    n = F.col("id")
    rows = spark.range(450_000).select(
        F.lit("a").alias("channel_id"), F.concat(F.lit("v"), n % 1000).alias("visitor_id"), F.lit(at(DAY_Y, 9)).alias("timestamp"),
        n.alias("timezone_offset"), F.lit("/").alias("url"), F.lit(None).cast("string").alias("referrer_url"), F.lit(at(DAY_Y, 9)).alias("ingest_ts"),
    )
    dataset.append_by_arrival_day(rows)
    stored = dataset.events()
    assert stored.count() == 450_000 and stored.select(F.input_file_name()).distinct().count() > 1
