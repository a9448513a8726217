"""Reports on the order of pages in sessions, compared with plain Python over the same rows."""

from collections import Counter, defaultdict

import pytest

from clicktrail.operators import session_reports as SR
from clicktrail.operators import traffic as TR
from clicktrail.plans import session_reports as PS
from clicktrail.sources.tables import read_table

from .helpers import DAY_Y, at, events


def nulls_first(*values):
    return [(v is not None, v) for v in values]


@pytest.fixture(scope="module")
def urls(spark, small):
    """Channel, session key and urls in hit order of each committed session."""
    found = []
    for r in PS.committed_sessions(spark, small).select("run_date", "channel_id", "visitor_id", "start_time", "hits").collect():
        hits = sorted(r.hits, key=lambda h: nulls_first(h.timestamp, h.url, h.referrer_url))
        found.append((r.channel_id, r[:4], [h.url for h in hits]))
    return found


def test_page_transitions_and_next_pages(spark, small, urls):
    moves, sessions, pooled = Counter(), defaultdict(set), defaultdict(Counter)
    for channel, key, own in urls:
        for a, b in zip(own, own[1:]):
            if a is not None and b is not None:
                moves[channel, a, b] += 1
                sessions[channel, a, b].add(key)
                pooled[a][b] += 1
    got = {(r.channel_id, r.from_url, r.to_url): (r.transitions, r.sessions) for r in PS.page_transitions(spark, small).collect()}
    assert got == {k: (n, len(sessions[k])) for k, n in moves.items()}
    best = {a: min((-n, b) for b, n in to.items()) for a, to in pooled.items()}
    got = {r.from_url: (-r.transitions, r.next_url) for r in PS.next_page_markov(spark, small).collect()}
    assert got == best


def test_frequent_paths(spark, small, urls):
    support = Counter()
    for _, _, own in urls:
        grams = {tuple(own[i : i + n]) for n in (2, 3, 4) for i in range(len(own) - n + 1)}
        support.update(g for g in grams if None not in g)
    least = max(2, 0.005 * len(urls))
    got = {tuple(r.path): (r.length, r.support) for r in PS.frequent_paths(spark, small).collect()}
    assert got == {p: (len(p), n) for p, n in support.items() if n >= least}


def test_session_integrity(spark, small):
    def problems(r):
        times = [h.timestamp for h in r.hits]
        known = [t for t in times if t is not None]
        checks = {
            "count": r.hit_count != len(r.hits),
            "start": r.start_time != min(known, default=None),
            "end": r.end_time != max(known, default=None),
            "order": any(a and b and a > b for a, b in zip(times, times[1:])),
        }
        return tuple(k for k, wrong in checks.items() if wrong)

    rows = read_table(spark, small, "session_history")
    damaged = rows.selectExpr("* except (hits)", "reverse(hits) as hits")
    for table in (rows, damaged):
        expected = Counter((r.channel_id, r.visitor_id, r.start_time, p) for r in table.collect() if (p := problems(r)))
        found = SR.session_integrity_check(table).collect()
        assert Counter((r.channel_id, r.visitor_id, r.start_time, tuple(r.problems)) for r in found) == expected


def test_heavy_hitters_stay_within_their_error(spark):
    rows = [("c", "v", at(DAY_Y, 1), 0, f"/{i % 7 if i % 2 else i}", None) for i in range(4000)] + [(None, "v", at(DAY_Y, 1), 0, "/x", None)]
    views, counters = events(spark, rows), 40
    with pytest.raises(ValueError):
        TR.approx_top_pages(views, counters=counters)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")  # many batches a task
    try:
        got = {(r.channel_id, r.url): r.est_hits for r in TR.approx_top_pages(views, 0.05, 0.02, counters).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    true = Counter((r[0], r[4]) for r in rows)
    assert set(got) == {k for k, n in true.items() if n >= 0.05 * 4000 or k[0] is None}
    assert all(true[k] - 4000 / (counters + 1) <= n <= true[k] for k, n in got.items())
