"""The rolling product KPI against a plain count, for days added one by one and at once."""

import datetime as dt
import random

import pytest

from basketry.plans import jobs, rolling
from basketry.session import fresh_folder

START = dt.date(2026, 3, 1)


@pytest.mark.parametrize("runs", [[[0, 1, 2, 5, 6, 9]], [[0], [1], [2, 5], [9], [6], [1]]])
def test_counts_equal_a_plain_count(spark, runs):
    dice = random.Random(4)
    lines = [(dice.choice([*range(12), None]), dice.choice([1, 2, 3, 99, None]), dice.choice([0, 1, None, 2]),
              START + dt.timedelta(days=dice.choice([0, 1, 2, 5, 6, 9]))) for _ in range(150)]
    orders = spark.createDataFrame([(i,) for i in [*range(10), 3, None]], "order_id long")
    products = spark.createDataFrame([(1,), (2,), (3,), (4,)], "product_id long")
    frame = spark.createDataFrame(lines, "order_id long, product_id long, reordered int, load_date date")
    wh = jobs.Warehouse(spark, fresh_folder(spark, "wh"))
    for run in runs:
        rolling.add_days(wh, orders, frame, products, [START + dt.timedelta(days=i) for i in run], window_days=4)
    expected = set()
    for day in {line[3] for line in lines}:
        for product in 1, 2, 3:
            near = [x for x in lines if x[1] == product and x[0] in range(10) and 0 <= (day - x[3]).days < 4]
            if near:
                bought, again = len({x[0] for x in near}), len({x[0] for x in near if x[2] == 1})
                expected.add((day, product, bought, again, again / bought))
    found = list(map(tuple, rolling.read_kpi(wh).collect()))
    assert set(found) == expected and len(found) == len(expected)
