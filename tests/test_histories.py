"""Catalogue periods, purchase history and repurchase intervals against plain-Python computations."""

import datetime
import statistics
from collections import defaultdict

import pytest

from basketry import commands
from basketry.plans import histories


def test_product_periods_end_with_any_change_or_gap(spark):
    day = [datetime.date(2026, 2, d) for d in (1, 2, 5, 6)]
    rows = [(1, "Tea", 1, 1, d) for d in day]
    rows += [(2, "Pie", 1, 1, day[0]), (2, "pie", 1, 1, day[1]), (2, "Pie", 1, 1, day[2])]
    rows += [(3, "Salt", 1, 1, day[0]), (3, "Salt", 1, 1, day[2]), (3, "Salt", 1, 1, day[3])]
    found = histories.product_periods(spark.createDataFrame(
        rows, "product_id long, product_name string, aisle_id long, department_id long, load_date date"))
    assert sorted((r.product_id, r.valid_from, r.product_name, r.valid_to, r.is_current) for r in found.collect()) == [
        (1, day[0], "Tea", None, True),
        (2, day[0], "Pie", day[1], False), (2, day[1], "pie", day[2], False), (2, day[2], "Pie", day[3], False),
        (3, day[0], "Salt", day[1], False), (3, day[2], "Salt", None, True)]


def test_periods_give_back_every_catalogue(spark, sf0001):
    catalogues = spark.read.parquet(f"{sf0001}/snapshot_products.parquet")
    periods = commands.dim_products_history(spark, sf0001)
    dates = catalogues.select("load_date").distinct()
    again = periods.join(dates, (dates.load_date >= periods.valid_from)
                         & (periods.valid_to.isNull() | (dates.load_date < periods.valid_to)))
    again = again.select(catalogues.columns)
    assert again.exceptAll(catalogues).count() == catalogues.exceptAll(again).count() == 0


@pytest.fixture(scope="module")
def bought(spark, sf0001):
    """Each shopper's orders in sequence, as (order_number, day, {product: cart position})."""
    orders, items = (df.collect() for df in commands._current(spark, sf0001))
    lines = defaultdict(dict)
    for row in items:
        lines[row.order_id][row.product_id] = row.add_to_cart_order
    shoppers = defaultdict(list)
    for row in sorted((r for r in orders if r.user_id is not None), key=lambda r: (r.order_number, r.order_id)):
        before = shoppers[row.user_id][-1][1] if shoppers[row.user_id] else 0
        shoppers[row.user_id].append((row.order_number, before + (row.days_since_prior_order or 0), lines[row.order_id]))
    return shoppers


def test_shopper_product_history(spark, sf0001, bought):
    want = {}
    for user, orders in bought.items():
        baskets = [(number, lines) for number, _, lines in orders if lines]
        for product in {p for _, lines in baskets for p in lines}:
            numbers = [n for n, lines in baskets if product in lines]
            carts = [lines[product] for _, lines in baskets if lines.get(product) is not None]
            want[user, product] = (
                len(numbers), min(numbers), max(numbers), sum(n > max(numbers) for n, _ in baskets),
                pytest.approx(len(numbers) / sum(n >= min(numbers) for n, _ in baskets)),
                pytest.approx(statistics.mean(carts)) if carts else None)
    found = {(r[0], r[1]): tuple(r[2:]) for r in commands.shopper_product_history(spark, sf0001).collect()}
    assert found == want


def test_product_repurchase_interval(spark, sf0001, bought):
    gaps = defaultdict(list)
    for user, orders in bought.items():
        last = {}
        for _, day, lines in orders:
            for product in lines:
                if product in last:
                    gaps[product].append((user, float(day - last[product])))
                last[product] = day
    want = {p: (len(x), len({u for u, _ in x}), pytest.approx(statistics.mean(d for _, d in x)),
                pytest.approx(statistics.median(d for _, d in x))) for p, x in gaps.items()}
    assert {r[0]: tuple(r[1:]) for r in commands.product_repurchase_interval(spark, sf0001).collect()} == want


def test_shopper_departments_add_up(spark, sf0001):
    def totals(rows):
        sums = defaultdict(lambda: [0, 0])
        for r in rows:
            sums[r.department_id, r.department][0] += r.lines
            sums[r.department_id, r.department][1] += r.reordered_lines
        return sums

    per_shopper = commands.reorder_rate_by_user_and_department(spark, sf0001).collect()
    assert totals(per_shopper) == totals(commands.reorder_rate_by_department(spark, sf0001).collect())
    assert all(r.reorder_rate == r.reordered_lines / r.lines for r in per_shopper)
