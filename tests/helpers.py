import datetime as dt

import duckdb
import pandas as pd

from clicktrail.schema import STORED_EVENT_SCHEMA

UTC = dt.timezone.utc
DAY_Y = dt.date(2024, 1, 15)
DAY_T = dt.date(2024, 1, 16)


def at(day: dt.date, hh: int, mm: int = 0, ss: int = 0, us: int = 0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hh, mm, ss, us, tzinfo=UTC)


def events(spark, rows):
    """Stored events from tuples (channel, visitor, ts, offset, url, referrer[, ingest_ts])."""
    full = []
    for r in rows:
        ch, v, ts, off, url, ref = r[:6]
        ing = r[6] if len(r) > 6 else ts
        full.append((ch, v, ts, off, url, ref, ing, ing.date() if ing else None))
    return spark.createDataFrame(full, STORED_EVENT_SCHEMA)


def normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif out[c].dtype == object:
            out[c] = out[c].map(
                lambda x: None if x is pd.NaT else (x.isoformat() if isinstance(x, (dt.date, dt.datetime)) else x)
            )
    out = out.astype(object).where(out.notna(), None)
    for c in out.columns:
        out[c] = out[c].map(lambda x: int(x) if isinstance(x, float) and x.is_integer() else x)
        out[c] = out[c].map(lambda x: int(x) if type(x).__name__.startswith(("int", "uint")) else x)
        out[c] = out[c].map(lambda x: tuple(x) if hasattr(x, "__len__") and not isinstance(x, (str, bytes, dict)) else x)
    return out.sort_values(list(out.columns), key=lambda s: s.map(repr)).reset_index(drop=True)


def duck(base: str, sql: str, tables=("page_views", "session_history", "rollover_runs", "payloads")) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).df()


def assert_same(spark_df, expected: pd.DataFrame, float_cols=()):
    from pyspark.sql.types import DateType

    expected = expected[list(spark_df.columns)].copy()
    for f in spark_df.schema.fields:
        if isinstance(f.dataType, DateType):
            expected[f.name] = pd.to_datetime(expected[f.name]).dt.date
    got = normalise(spark_df.toPandas())
    exp = normalise(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    for c in got.columns:
        if c in float_cols:
            assert all(abs(a - b) < 1e-9 for a, b in zip(got[c], exp[c])), c
        else:
            assert list(got[c].map(repr)) == list(exp[c].map(repr)), c


def tasks_of_stages(spark, action, partitions=50):
    """How many tasks each stage of ``action`` ran, while shuffles have ``partitions`` partitions."""
    def job_id():
        spark.sparkContext.parallelize([0], 1).count()
        return max(tracker.getJobIdsForGroup())

    tracker, key = spark.sparkContext.statusTracker(), "spark.sql.shuffle.partitions"
    usual, first = spark.conf.get(key), job_id()
    spark.conf.set(key, partitions)
    try:
        action()
    finally:
        spark.conf.set(key, usual)
    jobs = [job for i in range(first + 1, job_id()) if (job := tracker.getJobInfo(i))]
    stages = [stage for job in jobs for i in job.stageIds if (stage := tracker.getStageInfo(i))]
    return [stage.numCompletedTasks for stage in stages]
