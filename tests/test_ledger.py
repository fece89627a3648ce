"""Run-ledger folding from events, with fixed run ids and times."""

import datetime as dt

from basketry.plans import ledger
from basketry.plans.ledger import EVENT_SCHEMA

T0 = dt.datetime(2026, 1, 5, 6, 0, 0)


def _ev(run, seq, kind, at, status, counters=(0, 0, 0, 0), elapsed=None, error=None, step="load_orders"):
    return (run, seq, kind, at, step, None, status, 0, *counters, elapsed, error, dt.date(2026, 1, 5))


def test_fold_cases(spark):
    # Made-up run events with fixed ids and times.
    long_error = "x" * 5000
    events = [
        _ev("ok", 1, "start", T0, "RUNNING"),
        _ev("ok", 2, "finish", T0 + dt.timedelta(seconds=1), "SUCCESS", (123, 123, 0, 0), 1.0004),
        _ev("ok", 2, "finish", T0 + dt.timedelta(seconds=1), "SUCCESS", (123, 123, 0, 0), 1.0004),
        _ev("open", 1, "start", T0, "RUNNING"),
        _ev("twice", 1, "start", T0, "RUNNING"),
        _ev("twice", 2, "finish", T0 + dt.timedelta(seconds=2), "FAILED", elapsed=2.0, error="first"),
        _ev("twice", 3, "finish", T0 + dt.timedelta(seconds=1), "FAILED", elapsed=3.0, error="second"),
        _ev("long", 2, "finish", T0, "FAILED", elapsed=0.5, error=long_error),
    ]
    rows = {r.run_id: r for r in ledger.run_ledger(spark.createDataFrame(events[::-1], EVENT_SCHEMA)).collect()}
    ok = rows["ok"]
    assert (ok.status, ok.rows_extracted, ok.rows_loaded_raw, ok.rows_loaded_marts) == ("SUCCESS", 123, 123, 0)
    assert ok.execution_seconds == 1.0 and ok.error_message is None and ok.started_at == T0
    op = rows["open"]
    assert (op.status, op.rows_extracted, op.ended_at, op.execution_seconds) == ("RUNNING", 0, None, None)
    tw = rows["twice"]
    assert (tw.status, tw.error_message, tw.execution_seconds) == ("FAILED", "second", 3.0)
    lg = rows["long"]
    assert lg.started_at is None and len(lg.error_message) == 4000 and lg.step == "load_orders"


def test_reports(spark):
    events = [
        _ev("m", 1, "start", T0, "RUNNING", step="all"),
        _ev("m", 2, "finish", T0 + dt.timedelta(hours=1), "FAILED", elapsed=3600.0, error="boom", step="all"),
        ("c1", 1, "start", T0, "load_orders", "m", "RUNNING", 0, 0, 0, 0, 0, None, None, dt.date(2026, 1, 5)),
        ("c1", 2, "finish", T0, "load_orders", "m", "SUCCESS", 0, 10, 10, 0, 0, 1.5, None, dt.date(2026, 1, 5)),
        ("c2", 1, "start", T0, "staging", "m", "RUNNING", 0, 0, 0, 0, 0, None, None, dt.date(2026, 1, 5)),
        ("c2", 2, "finish", T0, "staging", "m", "FAILED", 0, 0, 0, 0, 0, 2.0, "bad", dt.date(2026, 1, 5)),
        ("c3", 1, "start", T0, "data_quality", "m", "RUNNING", 0, 0, 0, 0, 0, None, None, dt.date(2026, 1, 5)),
        ("c3", 2, "finish", T0, "data_quality", "m", "FAILED", 0, 0, 0, 0, 0, 2.0, "dq", dt.date(2026, 1, 5)),
        ("hang", 1, "start", T0, "marts", None, "RUNNING", 0, 0, 0, 0, 0, None, None, dt.date(2026, 1, 5)),
    ]
    led = ledger.run_ledger(spark.createDataFrame(events, EVENT_SCHEMA))
    roll = ledger.master_run_rollup(led).first()
    assert (roll.steps_run, roll.failed_step, roll.rows_loaded_raw) == (3, "data_quality", 10)
    stuck = ledger.stuck_runs(led, T0 + dt.timedelta(hours=7), 6).collect()
    assert [(r.run_id, r.hours_running) for r in stuck] == [("hang", 7.0)]
    health = ledger.daily_run_health(led).first()
    assert (health.masters, health.failed, health.published) == (1, 1, False)
    stats = {r.step: r for r in ledger.step_runtime_stats(led).collect()}
    assert stats["load_orders"].avg_seconds == 1.5 and stats["marts"].running == 1
