import datetime as dt

import pytest
from pyspark.sql import functions as F

from clicktrail.operators import session_reports as SR
from clicktrail.operators import traffic as TR
from clicktrail.plans import session_reports as PS
from clicktrail.plans import traffic as PT

from .helpers import DAY_Y, assert_same, at, duck, events

CASES = [
    (PT.daily_channel_traffic, TR.DAILY_CHANNEL_TRAFFIC_SQL, ()),
    (PT.hourly_hits, TR.HOURLY_HITS_SQL, ()),
    (PT.null_profile, TR.NULL_PROFILE_SQL, ()),
    (PT.offset_profile, TR.OFFSET_PROFILE_SQL, ()),
    (PT.arrival_day_slots, TR.ARRIVAL_DAY_SLOTS_SQL, ()),
    (PT.top_pages, TR.TOP_PAGES_SQL, ()),
    (PT.dedupe_events, TR.DEDUPE_EVENTS_SQL, ()),
    (PT.returning_visitors, TR.RETURNING_VISITORS_SQL, ("share",)),
    (PT.cross_channel_visitors, TR.CROSS_CHANNEL_VISITORS_SQL, ()),
    (PT.duplicate_event_report, TR.DUPLICATE_EVENT_REPORT_SQL, ()),
    (PS.sessions_per_channel_day, SR.SESSIONS_PER_CHANNEL_DAY_SQL, ()),
    (PS.bounce_rate, SR.BOUNCE_RATE_SQL, ("bounce_rate",)),
    (PS.run_log_gaps, SR.RUN_LOG_GAPS_SQL, ()),
]


@pytest.mark.parametrize("job,sql,floats", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, small, job, sql, floats):
    assert_same(job(spark, small), duck(small, sql), floats)


def test_url_parts(spark):
    rows = [
        ("c", "v", at(DAY_Y, 1), 0, "HTTPS://Shop.Example/Cart?x=1#top", None),
        ("c", "v", at(DAY_Y, 2), 0, "https://shop.example?q=a", None),
        ("c", "v", at(DAY_Y, 3), 0, "/relative/path", None),
        ("c", "v", at(DAY_Y, 4), 0, "https://shop.example/café/", None),
    ]
    got = {r.url: (r.scheme, r.host, r.path, r.query) for r in TR.url_parts(events(spark, rows)).collect()}
    assert got["HTTPS://Shop.Example/Cart?x=1#top"] == ("https", "shop.example", "/Cart", "x=1")
    assert got["https://shop.example?q=a"] == ("https", "shop.example", "/", "q=a")
    assert got["/relative/path"] == (None, None, None, None)
    assert got["https://shop.example/café/"] == ("https", "shop.example", "/café/", None)


def test_duplicate_report_and_dedupe(spark):
    base = ("c", "v", at(DAY_Y, 10), 0, "/a", None)
    rows = [base + (at(DAY_Y, 10, 0, 1),), base + (at(DAY_Y, 10, 0, 1),), base + (at(DAY_Y, 10, 5),), ("c", "w", at(DAY_Y, 11), None, "/b", None)]
    ev = events(spark, rows)
    r = TR.duplicate_event_report(ev).first()
    assert (r.rows, r.events, r.exact_repeats, r.retries) == (4, 2, 1, 1)
    d = TR.dedupe_events(ev).collect()
    assert len(d) == 2 and min(x.ingest_ts for x in d if x.visitor_id == "v") == dt.datetime(2024, 1, 15, 10, 0, 1)
    assert TR.dedupe_events(TR.dedupe_events(ev)).count() == 2


def test_id_variants(spark):
    rows = [("Shop", "v", at(DAY_Y, 1), 0, "/", None), (" shop", "v", at(DAY_Y, 2), 0, "/", None), ("other", "V\t", at(DAY_Y, 3), 0, "/", None)]
    got = {(r.column_name, r.raw_value) for r in TR.id_variants(events(spark, rows)).collect()}
    assert got == {("channel_id", "Shop"), ("channel_id", " shop"), ("visitor_id", "v"), ("visitor_id", "V\t")}


def test_exact_quantiles(spark):
    df = spark.createDataFrame([("a", float(x)) for x in [0, 0, 0, 1, 2, 3, 4, 5, 6, 100]], "channel_id string, duration double")
    r = SR.exact_quantiles(df, "channel_id", "duration", {"p50": 0.5, "p90": 0.9}).first()
    assert (r.sessions, r.p50, r.p90) == (10, 2.0, 6.0)


def test_session_integrity(spark):
    def hit(h, u):
        return (dt.datetime(2024, 1, 15, h), u, None)

    rows = [
        ("c", "ok", 0, dt.datetime(2024, 1, 15, 1), dt.datetime(2024, 1, 15, 2), 2, [hit(1, "/a"), hit(2, "/b")], dt.date(2024, 1, 15), dt.date(2024, 1, 16)),
        ("c", "bad", 0, dt.datetime(2024, 1, 15, 1), dt.datetime(2024, 1, 15, 3), 3, [hit(2, "/a"), hit(1, "/b")], dt.date(2024, 1, 14), dt.date(2024, 1, 16)),
    ]
    from clicktrail.schema import STORED_SESSION_SCHEMA

    df = spark.createDataFrame(rows, STORED_SESSION_SCHEMA)
    out = SR.session_integrity_check(df).collect()
    assert [(r.visitor_id, r.problems) for r in out] == [("bad", ["count", "end", "date", "order"])]


def test_frequent_paths_and_transitions(spark, small):
    sessions = PS.committed(spark, small)
    paths = SR.frequent_paths(sessions)
    assert paths.where(F.col("length") != F.size("path")).count() == 0
    trans = SR.page_transitions(sessions)
    assert trans.where(F.col("sessions") > F.col("transitions")).count() == 0
    markov = SR.next_page_markov(sessions)
    assert markov.where((F.col("probability") <= 0) | (F.col("probability") > 1)).count() == 0


def test_exact_quantiles_match_brute_force(spark):
    import math
    import random

    rng = random.Random(3)
    rows = []
    for key in ("a", "b", None):
        for _ in range(rng.randint(1, 2000)):
            rows.append((key, rng.choice([0.0, 0.0, -1.5, round(rng.expovariate(0.001), 3)])))
    df = spark.createDataFrame(rows, "channel_id string, duration double")
    got = {r.channel_id: (r.sessions, r.p50, r.p90) for r in SR.exact_quantiles(df, "channel_id", "duration", {"p50": 0.5, "p90": 0.9}).collect()}
    for key in ("a", "b", None):
        vals = sorted(v for k, v in rows if k == key)
        n = len(vals)
        assert got[key] == (n, vals[max(1, math.ceil(0.5 * n)) - 1], vals[max(1, math.ceil(0.9 * n)) - 1])


def test_heavy_hitters_bounds_with_few_counters(spark):
    import random

    rng = random.Random(5)
    urls = ["/hot"] * 300 + ["/warm"] * 120 + [f"/tail/{i}" for i in range(400)] + [f"/tail/{rng.randint(0, 50)}" for _ in range(200)]
    rng.shuffle(urls)
    rows = [("c" if i % 7 else None, "v", at(DAY_Y, 1), 0, u, None) for i, u in enumerate(urls)]
    ev = events(spark, rows).repartition(6)
    counters = 20
    got = {(r.channel_id, r.url): r.est_hits for r in TR.approx_top_pages(ev, 0.1, 0.05, counters).collect()}
    exact = {}
    for ch, _, _, _, u, _ in rows:
        exact[(ch, u)] = exact.get((ch, u), 0) + 1
    n = {ch: sum(c for (k, _), c in exact.items() if k == ch) for ch in ("c", None)}
    for key, c in exact.items():
        if c >= 0.1 * n[key[0]]:
            assert key in got
        if c < 0.05 * n[key[0]]:
            assert key not in got
    for key, est in got.items():
        assert exact[key] - n[key[0]] / (counters + 1) <= est <= exact[key]


def test_dedupe_deals_events_out_before_it_groups_them(spark, capsys):
    """Grouping first would hold all rows of a file, as hardly any repeat."""
    TR.dedupe_events(events(spark, [("c", "v", at(DAY_Y, 1), 0, "/", None)])).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
