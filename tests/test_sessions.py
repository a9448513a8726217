import datetime as dt

from pyspark.sql import functions as F

from clicktrail.operators import sessions as S
from clicktrail.plans import sessions as P

from .helpers import DAY_T, DAY_Y, assert_same, at, duck, events

CUTOFF = DAY_T


def midnight_scenario(spark):
    """Ten visitors on one channel, hits 30 minutes apart, around one midnight."""
    rows = []

    def visit(vid, start, n):
        for k in range(n):
            ts = start + dt.timedelta(minutes=30 * k)
            rows.append(("shop", vid, ts, -60, f"/product/p{k}", "/lister"))

    for i, n in enumerate([5, 9, 13, 17]):
        visit(f"y{i}", at(DAY_Y, 12, 0, i), n)
    visit("evening", at(DAY_Y, 22), 3)
    visit("span", at(DAY_Y, 23), 4)
    for i, n in enumerate([5, 9, 13, 17]):
        visit(f"t{i}", at(DAY_T, 12, 0, i), n)
    return events(spark, rows)


def test_midnight_scenario(spark):
    ev = midnight_scenario(spark)
    assert ev.count() == 95
    closed = S.close_sessions(ev, CUTOFF).collect()
    assert len(closed) == 5
    assert sum(r.hit_count for r in closed) == 47
    evening = [r for r in closed if r.visitor_id == "evening"][0]
    assert evening.end_time == dt.datetime(2024, 1, 15, 23, 0)
    carried = S.carryover_events(ev, CUTOFF)
    assert sorted(r.timestamp.minute for r in carried.collect()) == [0, 30]
    open_rows = S.open_visitor_events(ev, CUTOFF)
    assert open_rows.count() == 48
    later = S.close_sessions(open_rows, dt.date(2024, 1, 17)).collect()
    assert len(later) == 5 and sum(r.hit_count for r in later) == 48


def test_session_invariants(spark):
    ev = midnight_scenario(spark)
    s = S.close_sessions(ev, CUTOFF)
    bad = s.where(
        (F.col("hit_count") != F.size("hits")) | (F.col("hits") != F.sort_array("hits")) | (F.col("end_time") >= F.lit(S._cutoff(CUTOFF)))
    )
    assert bad.count() == 0
    # closed and open rows partition the input
    assert S.closed_events(ev, CUTOFF).count() + S.open_visitor_events(ev, CUTOFF).count() == ev.count()


def test_edge_cases(spark):
    y, t = DAY_Y, DAY_T
    cases = {
        # last seen exactly at midnight: still open
        "e1": [("c", "e1", at(y, 23, 30), 0, "/a", None), ("c", "e1", at(t, 0), 0, "/b", None)],
        # a hit on another channel holds the visitor open
        "e2": [("a", "e2", at(y, 10), 0, "/a", None), ("b", "e2", at(t, 1), 0, "/b", None)],
        # no gap rule inside a day
        "e3": [("c", "e3", at(y, 0, 10), 0, "/a", None), ("c", "e3", at(y, 23, 50), 0, "/b", None)],
        # NULL visitors are one visitor
        "e7": [("c", None, at(y, 9), 0, "/a", None), ("c", None, at(y, 11), 0, "/b", None)],
        # equal times: ties broken by url
        "e8": [("c", "e8", at(y, 10), 0, "/b", None), ("c", "e8", at(y, 10), 0, "/a", None), ("c", "e8", at(y, 10), 0, "/a", None)],
        # largest offset wins, NULL ignored
        "e9": [("c", "e9", at(y, 8), -60, "/a", None), ("c", "e9", at(y, 9), 120, "/a", None), ("c", "e9", at(y, 10), None, "/a", None)],
    }
    ev = events(spark, [r for rows in cases.values() for r in rows])
    out = {r.visitor_id: r for r in S.close_sessions(ev, CUTOFF).collect()}
    assert "e1" not in out and "e2" not in out
    assert out["e3"].hit_count == 2
    assert out[None].hit_count == 2
    assert [h.url for h in out["e8"].hits] == ["/a", "/a", "/b"]
    assert out["e9"].timezone_offset == 120
    assert S.closed_events(ev, CUTOFF, inclusive=True).where("visitor_id = 'e1'").count() == 2


def test_close_sessions_matches_sql(spark, small):
    got = P.close_sessions(spark, small)
    flat = got.select(
        "channel_id",
        "visitor_id",
        "timezone_offset",
        F.unix_micros("start_time").alias("start_us"),
        F.unix_micros("end_time").alias("end_us"),
        "hit_count",
        F.array_join(
            F.transform(
                "hits",
                lambda h: F.concat_ws(
                    "|", F.unix_micros(h["timestamp"]).cast("string"), F.coalesce(h["url"], F.lit("~")), F.coalesce(h["referrer_url"], F.lit("~"))
                ),
            ),
            " ",
        ).alias("hits"),
    )
    assert_same(flat, duck(small, S.CLOSE_SESSIONS_FLAT_SQL))


def brute_force_segments(rows, grace=dt.timedelta(hours=2)):
    """Per visitor, split time-ordered hits where a hit is after the previous hit's deadline."""
    by_visitor = {}
    for r in rows:
        by_visitor.setdefault(r.visitor_id, []).append(r)
    out = set()
    for vid, hits in by_visitor.items():
        hits.sort(key=lambda r: r.timestamp)
        segs, cur = [], [hits[0]]
        for a, b in zip(hits, hits[1:]):
            day = dt.datetime(a.timestamp.year, a.timestamp.month, a.timestamp.day)
            if b.timestamp > day + dt.timedelta(days=1) + grace:
                segs.append(cur)
                cur = []
            cur.append(b)
        segs.append(cur)
        for i, seg in enumerate(segs):
            for ch in {h.channel_id for h in seg}:
                part = [h for h in seg if h.channel_id == ch]
                out.add((ch, vid, min(h.timestamp for h in part), len(part), i < len(segs) - 1))
    return out


def test_backfill_matches_brute_force(spark, small):
    hist = P.history(spark, small)
    got = {
        (r.channel_id, r.visitor_id, r.start_time, r.hit_count, r.closed)
        for r in S.backfill_sessions(hist).collect()
    }
    assert got == brute_force_segments(hist.collect())


def test_backfill_odd_rows(spark):
    y, t = DAY_Y, DAY_T
    rows = [
        ("c", "v", at(y, 10), 0, "/a", None),
        ("c", "v", at(t, 2), 0, "/b", None),  # exactly on the deadline: same segment
        ("c", "v", at(dt.date(2024, 1, 17), 2, 0, 0, 1), 0, "/c", None),  # just after: new segment
        ("d", "v", at(dt.date(2024, 1, 17), 3), 0, "/d", None),
    ]
    out = sorted(S.backfill_sessions(events(spark, rows)).collect(), key=lambda r: (r.start_time, r.channel_id))
    assert [(r.channel_id, r.hit_count, r.closed) for r in out] == [("c", 2, True), ("c", 1, False), ("d", 1, False)]


def test_classify_arrivals(spark):
    y, t = DAY_Y, DAY_T
    rows = [
        ("c", "v", at(t, 0, 10), 0, "/a", None, at(y, 23, 55)),  # ahead
        ("c", "v", at(y, 10), 0, "/a", None, at(y, 10, 1)),  # on time
        ("c", "v", at(y, 23, 50), 0, "/a", None, at(t, 1, 59)),  # in grace
        ("c", "v", at(y, 23, 50), 0, "/a", None, at(t, 2, 0, 1)),  # late
    ]
    got = [r.arrival_class for r in S.classify_arrivals(events(spark, rows)).collect()]
    assert got == ["ahead", "on_time", "in_grace", "late"]


def test_last_seen_sorts_no_visitor(spark, capsys):
    """A sort would hold all events of the busiest visitor in one task."""
    S.with_last_seen(events(spark, [("c", "v", at(DAY_Y, 1), 0, "/", None)])).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
