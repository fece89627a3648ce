"""fact_orders and the weekday KPI against a plain-Python computation on random small baskets."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketry.plans import models
from basketry.sources.tables import ITEMS_SCHEMA, ORDERS_SCHEMA

# Made-up orders and lines: few ids so that repeats, NULL ids, orphans and odd flags all occur.
order_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 6)), st.integers(1, 3), st.just("prior"),
                                st.integers(1, 4), st.one_of(st.none(), st.integers(0, 6)), st.integers(0, 23),
                                st.none()), min_size=0, max_size=12)
line_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 8)), st.one_of(st.none(), st.integers(1, 5)),
                               st.integers(1, 9), st.one_of(st.none(), st.integers(-1, 2))), min_size=0, max_size=25)


def _expected_fact(orders, lines):
    n, k = defaultdict(int), defaultdict(int)
    for o, p, _, r in lines:
        if o is None:
            continue
        n[o] += p is not None
        k[o] += r == 1
    groups = defaultdict(int)
    for o, u, _, num, dow, hour, gap in orders:
        groups[(o, u, num, dow, hour, gap)] += 1
    out = {}
    for key, copies in groups.items():
        o = key[0]
        items = copies * n[o] if o is not None else 0
        reordered = copies * k[o] if o is not None else 0
        out[key] = (items, reordered, reordered / items if items else 0.0, reordered > 0)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(order_rows, line_rows)
def test_fact_orders_and_weekday_kpi(spark, orders, lines):
    o = spark.createDataFrame(orders, ORDERS_SCHEMA)
    i = spark.createDataFrame(lines, ITEMS_SCHEMA)
    fact = models.fact_orders(o, i)
    got = {(r.order_id, r.user_id, r.order_number, r.order_dow, r.order_hour_of_day, r.days_since_prior_order):
           (r.items_in_order, r.reordered_items_in_order, r.reorder_item_rate, r.has_any_reorder)
           for r in fact.collect()}
    want = _expected_fact(orders, lines)
    assert got.keys() == want.keys()
    for key, (items, reordered, rate, flag) in want.items():
        g = got[key]
        assert (g[0], g[1], g[3]) == (items, reordered, flag) and abs(g[2] - rate) < 1e-12
    kpi = {r.order_dow: r for r in models.kpi_orders_by_dow(fact).collect()}
    by_dow = defaultdict(list)
    for key, value in want.items():
        by_dow[key[3]].append(value)
    assert set(kpi) == set(by_dow)
    for dow, values in by_dow.items():
        assert kpi[dow].total_orders == len(values)
        assert abs(kpi[dow].avg_items_per_order - sum(v[0] for v in values) / len(values)) < 1e-9
        assert abs(kpi[dow].avg_reorder_item_rate - sum(v[2] for v in values) / len(values)) < 1e-9
