"""The command line: load dates reach the jobs, and a failed gate fails the process."""

import datetime as dt

import pytest

from basketry.__main__ import main


@pytest.fixture
def dirty_day(spark, sf0001):
    return str(spark.read.parquet(f"{sf0001}/basket_orders.parquet").agg({"load_date": "min"}).first()[0])


def test_failed_gate_exits_with_an_error(spark, sf0001, dirty_day, capfd):
    assert main(["run_data_quality", sf0001, "--load-date", dirty_day]) == 1
    assert main(["dq_domain", sf0001]) == 0


def test_load_date_is_used_or_refused(spark, sf0001, dirty_day, tmp_path):
    assert main(["scan_snapshot", sf0001, "--load-date", dirty_day, "--out", f"{tmp_path}/out"]) == 0
    days = spark.read.parquet(f"{tmp_path}/out").select("load_date").distinct().collect()
    assert [row.load_date for row in days] == [dt.date.fromisoformat(dirty_day)]
    with pytest.raises(SystemExit):
        main(["row_count", sf0001, "--load-date", dirty_day])
