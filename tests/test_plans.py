from clicktrail.plans import sessions, traffic


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_input_bounds_reach_the_scan(spark, small):
    text = plan_text(sessions.close_sessions(spark, small))
    assert "PushedFilters: [IsNotNull(ingest_ts), LessThanOrEqual(ingest_ts" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_reports_prune_columns(spark, small):
    text = plan_text(traffic.daily_channel_traffic(spark, small))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "url" not in scan.split("ReadSchema")[1]
