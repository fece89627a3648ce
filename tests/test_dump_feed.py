"""The change feed of full dumps: replayed changes give the dump, and a cut-short dump deletes nothing."""

import datetime as dt
import random

import pytest

from basketry.plans import dump_feed, jobs
from basketry.session import fresh_folder

DAYS = [dt.date(2026, 3, day) for day in range(1, 7)]


def dumps_of(spark, days):
    """Made-up dumps: values change, keys come and go, and the third and fourth days lack many keys."""
    dice = random.Random(5)
    held, by_day = {i: dice.choice([None, 1, 2]) for i in range(60)}, {}
    for n, day in enumerate(DAYS):
        for key in dice.sample(sorted(held), 6):
            held[key] = dice.choice([None, 1, 2])
        held[100 + n] = n
        if n:
            del held[dice.choice(sorted(held))]
        by_day[day] = dict(list(held.items())[:20 if n in (2, 3) else None])
    rows = [(key, value, day) for day in days for key, value in by_day[day].items()]
    lines = [(key, 7, value, day) for key, value, day in rows]
    return by_day, {"orders": dump_feed.Dump(spark.createDataFrame(rows, "order_id long, hour int, load_date date"), ("order_id",)),
                    "lines": dump_feed.Dump(spark.createDataFrame(
                        lines, "order_id long, product_id long, place int, load_date date"), ("order_id", "product_id"))}


@pytest.mark.parametrize("runs", [[6], [1, 2, 3, 6, 6]])
def test_replayed_changes_give_each_accepted_dump(spark, runs):
    wh = jobs.Warehouse(spark, fresh_folder(spark, "wh"))
    for landed in runs:
        by_day, dumps = dumps_of(spark, DAYS[:landed])
        dump_feed.sync_dumps(wh, dumps, max_missing=0.1)
    decided = {(row.load_date, row.accepted) for row in dump_feed.decisions(wh).collect()}
    assert decided == {(day, n not in (2, 3)) for n, day in enumerate(DAYS)}
    feed, state = dump_feed.change_feed(wh, "orders").collect(), {}
    for n, day in enumerate(DAYS):
        for row in (row for row in feed if row.load_date == day):
            assert (row.change == "insert") == (row.order_id not in state)
            if row.change == "delete":
                del state[row.order_id]
            else:
                assert row.change == "insert" or state[row.order_id] != row.hour
                state[row.order_id] = row.hour
        if n not in (2, 3):
            assert state == by_day[day]
    assert dict(wh.store.read(dump_feed.current_name("orders")).collect()) == by_day[DAYS[-1]]
    assert dump_feed.change_feed(wh, "lines").count() == len(feed)
