import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicktrail.operators.session_reports import session_integrity_check
from clicktrail.plans import named_tables
from clicktrail.runtime import fresh_folder
from clicktrail.schema import STORED_SESSION_SCHEMA
from clicktrail.sources.catalog import NamedTables
from tests.helpers import at, events

DAYS = [dt.date(2024, 1, d) for d in (15, 16, 17)]


def rows_of(df):
    return Counter(map(str, df.collect()))


def tables(spark, **rows):
    found = NamedTables(spark, f"test_{uuid.uuid4().hex[:10]}", fresh_folder(spark, "database"))
    found.create(**rows)
    return found


@pytest.fixture
def stored(spark):
    rows = [("a", f"v{i % 4}", at(d, i), None, "/", None) for d in DAYS for i in range(6)]
    return tables(spark, events=events(spark, [*rows, rows[0]]))


def test_named_tables_hold_the_given_rows(spark, small):
    found = named_tables.named_tables(spark, small)
    told = {r.table_name: r for r in found.describe().collect()}
    for table, source in named_tables.SOURCES.items():
        given = spark.read.parquet(f"{small}/{source}.parquet")
        assert rows_of(spark.sql(f"SELECT * FROM {found.name(table)}").select(given.columns)) == rows_of(given)
        assert told[table].rows == given.count() and told[table].fields == [f"{n} {t}" for n, t in given.dtypes]
    assert told["sessions"].partition_fields == ["session_date", "run_date"] and told["runs"].partition_fields == []
    found.create(events=spark.table(found.name("events")).limit(1))  # exists, so nothing changes
    assert spark.table(found.name("events")).count() == told["events"].rows


def test_dropping_a_day(spark, stored):
    before = spark.table(stored.name("events"))
    other = rows_of(before.where(F.col("ingest_date") != DAYS[1]))
    for _ in range(2):
        stored.drop_event_day(DAYS[1])
        assert rows_of(spark.table(stored.name("events"))) == other


def test_erasing_and_compacting(spark, stored):
    stay = rows_of(spark.table(stored.name("events")).where("visitor_id != 'v1'"))
    stored.erase("events", F.col("visitor_id") == "v1")
    stored.compact("events")
    assert rows_of(spark.table(stored.name("events"))) == stay
    assert all(len(p.asDict()) == 1 for p in spark.sql(f"SHOW PARTITIONS {stored.name('events')}").collect())
    files = spark.read.option("recursiveFileLookup", True).parquet(stored.location)  # also those that no table reads
    assert files.where("visitor_id = 'v1'").count() == 0


def test_a_stopped_rewrite_leaves_old_or_new_partitions(spark, stored, monkeypatch):
    """Stops at each step in turn; every day then has all of its old or all of its new rows."""
    old = {d: rows_of(spark.table(stored.name("events")).where(F.col("ingest_date") == d)) for d in DAYS}
    new = {d: rows_of(spark.table(stored.name("events")).where(F.col("ingest_date") == d).where("visitor_id != 'v1'")) for d in DAYS}
    run, seen = spark.sql, set()

    class Stopped(Exception):
        pass

    for last in range(1, 12):
        calls = iter(range(last))

        def sql(statement, calls=calls, **options):
            if next(calls, None) is None:
                raise Stopped
            return run(statement, **options)

        monkeypatch.setattr(stored.spark, "sql", sql)
        try:
            stored.erase("events", F.col("visitor_id") == "v1")
        except Stopped:
            pass
        monkeypatch.setattr(stored.spark, "sql", run)
        spark.catalog.refreshTable(stored.name("events"))
        now = {d: rows_of(spark.table(stored.name("events")).where(F.col("ingest_date") == d)) for d in DAYS}
        assert all(now[d] in (old[d], new[d]) for d in DAYS)
        seen.add(sum(now[d] == new[d] for d in DAYS))
    assert 3 in seen and len(seen) > 2


def test_repaired_sessions_agree_with_their_hits(spark):
    """Sessions on the wrong day, without a day, with a wrong count or order, and written twice."""
    hits = [(at(DAYS[0], 9), "/a", None), (at(DAYS[0], 8), "/b", None)]
    moved = [(at(DAYS[1], 9), "/c", "/a")]
    right = ("a", "v", None, at(DAYS[0], 8), at(DAYS[0], 9), 2, hits[::-1], DAYS[0], DAYS[1])
    rows = [
        right, right, ("a", "v", None, None, None, 7, hits, DAYS[2], DAYS[1]), ("a", "w", 5, None, None, 1, moved, DAYS[0], DAYS[2]),
        ("b", None, 1, at(DAYS[0], 1), None, 1, [(None, "/", None)], DAYS[0], DAYS[1]), ("b", "x", 1, None, None, 1, moved, None, DAYS[1]),
        ("a", "v", 3, at(DAYS[0], 8), at(DAYS[0], 9), 2, hits[::-1], DAYS[0], DAYS[1]),
    ]
    found = tables(spark, sessions=spark.createDataFrame(rows, STORED_SESSION_SCHEMA))
    for _ in range(2):
        found.repair_sessions()
        now = spark.table(found.name("sessions"))
        assert session_integrity_check(now).count() == 0
        assert sorted((r.visitor_id or "", r.timezone_offset or 0, r.hit_count, str(r.session_date), r.run_date.day) for r in now.collect()) == [
            ("", 1, 1, "None", 16), ("v", 0, 2, "2024-01-15", 16), ("v", 3, 2, "2024-01-15", 16), ("w", 5, 1, "2024-01-16", 17), ("x", 1, 1, "2024-01-16", 16),
        ]
