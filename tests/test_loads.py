"""Loads of landed CSV files: a whole snapshot is published, or nothing of it."""

import datetime

import pytest

from basketry import commands

DAY = datetime.date(2026, 1, 30)
LINES = ["order_id,product_id,add_to_cart_order,reordered", "1,100,1,0", "1,101,,1"]
AISLES, DEPARTMENTS = ["aisle_id,aisle", '1,"tea, coffee"'], ["department_id,department", "7,drinks", "8,bakery"]
PRODUCTS = ["product_id,product_name,aisle_id,department_id", "100,Green tea,1,7", "101,Bun,1,8", "102,Roll,1,8"]


@pytest.fixture
def land(spark, tmp_path):
    """Writes made-up files of one date as landed lines and returns their folder."""
    def write(**files):
        rows = [(f"raw/{table}/load_date={DAY}/{table}.csv", number, line)
                for table, lines in files.items() for number, line in enumerate(lines, 1)]
        spark.createDataFrame(rows, "path string, line_no long, text string").write.parquet(
            f"{tmp_path}/landed_lines.parquet")
        return str(tmp_path)
    return write


def test_basket_lines_load(spark, land):
    loaded = commands.load_order_items(spark, land(order_products_prior=LINES), DAY)
    assert sorted(map(tuple, loaded.collect())) == [(1, 100, 1, 0), (1, 101, None, 1)]


@pytest.mark.parametrize("bad", ["1,100,5,1", "1,,3,0", "1,102,x,0", "1,102,3"],
                         ids=["repeated key", "null key", "bad number", "missing field"])
def test_one_bad_basket_line_rejects_the_load(spark, land, bad):
    assert commands.load_order_items(spark, land(order_products_prior=[*LINES, bad]), DAY).count() == 0


def test_dimensions_load_together(spark, land):
    counts = commands.load_dimensions(spark, land(aisles=AISLES, departments=DEPARTMENTS, products=PRODUCTS), DAY)
    assert sorted(value for row in counts.collect() for value in row if isinstance(value, int))[-1] == 6


def test_a_missing_dimension_file_rejects_all(spark, land):
    assert commands.load_dimensions(spark, land(aisles=AISLES, products=PRODUCTS), DAY).count() == 0
