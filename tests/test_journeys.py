import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

from clicktrail.operators import journeys
from tests.helpers import DAY_Y, at, events

SHOP = "https://shop.example"


def test_checkouts_are_credited_to_the_latest_referral(spark):
    """Made-up visits with ties, repeated rows, missing fields, and referrals days before the checkout."""
    rng = random.Random(6)
    hosts = [None, "https://b.example/x", "https://a.example", f"{SHOP}/cart", "nothing"]
    rows = []
    for _ in range(900):
        when = at(DAY_Y, rng.randrange(24)) + dt.timedelta(days=rng.randrange(12))
        url = rng.choice([f"{SHOP}/checkout", f"{SHOP}/checkout?x=1", f"{SHOP}/Checkout", f"{SHOP}/", f"{SHOP}/", None])
        rows.append((rng.choice(["x", "y", None]), rng.choice(["v", "w", "u", None]), rng.choice([when, when, None]), 0, url, rng.choice(hosts), at(DAY_Y, 1)))
    rows += rows[:100]
    referrals, bought = defaultdict(list), set()
    for channel, visitor, when, _, url, referrer, _ in rows:
        if None in (channel, visitor, when):
            continue
        if url and url.split("?")[0] == f"{SHOP}/checkout":
            bought.add((channel, visitor, when))
        if url and referrer in hosts[1:3]:
            referrals[channel, visitor].append((when, referrer.split("/")[2]))
    credits = defaultdict(list)
    for channel, visitor, when in bought:
        earlier = [r for r in referrals[channel, visitor] if r[0] <= when]
        latest = max((r[0] for r in earlier), default=None)
        credits[channel, min((r[1] for r in earlier if r[0] == latest), default=None)].append(visitor)
    totals = Counter(channel for channel, _, _ in bought)
    wanted = {(c, h, len(v), len(set(v)), len(v) / totals[c]) for (c, h), v in credits.items()}
    assert {tuple(r) for r in journeys.checkout_attribution(events(spark, rows)).collect()} == wanted and len(wanted) > 4


def test_channels_that_share_segments(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        when = at(DAY_Y, rng.randrange(24), rng.randrange(60)) + dt.timedelta(days=rng.randrange(25))
        rows.append((rng.choice(["x", "y", "z", "Z", None]), rng.choice([f"v{i}" for i in range(25)] + [None]), when, 0, "/", None))
    rows += rows[:50]
    visits = defaultdict(list)
    for channel, visitor, when, *_ in rows:
        visits[visitor].append((when, channel))
    shared = defaultdict(list)
    for visitor, hits in visits.items():
        segments, last = [], None
        for when, channel in sorted(hits, key=lambda x: x[0]):
            if last is None or when > dt.datetime.combine(last.date(), dt.time(2), last.tzinfo) + dt.timedelta(days=1):
                segments.append(set())
            segments[-1].add(channel)
            last = when
        for channels in segments if visitor else ():
            for pair in combinations(sorted(channels - {None}), 2):
                shared[pair].append(visitor)
    found = {tuple(r) for r in journeys.channel_overlap(events(spark, rows)).collect()}
    assert found == {(*pair, len(set(v)), len(v)) for pair, v in shared.items()} and found
