"""Properties on small generated stars: key-first statements equal joining first, and on
clean data every breakdown adds up to the period totals."""

from __future__ import annotations

import datetime as dt
import decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions.measures import STATEMENT_COLUMNS
from salesmart.operators.period import in_period
from salesmart.plans import reports
from salesmart.schema import STAR_SCHEMAS, Star

# Each example runs Spark jobs, so failing examples are reported without shrinking.
QUICK = [Phase.explicit, Phase.reuse, Phase.generate]
DAYS = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(20)]
money = st.one_of(st.none(), st.decimals(min_value=-500, max_value=500, places=2).map(lambda d: decimal.Decimal(d)))
names = st.sampled_from(["A", "B", "b", "A ", None])

fact_rows = st.lists(
    st.tuples(
        st.sampled_from(["O1", "O2", "O3", None]),
        st.sampled_from([int(d.strftime("%Y%m%d")) for d in DAYS] + [20991231, None]),
        st.integers(1, 3),
        st.integers(1, 4),
        money,
        money,
        money,
    ),
    min_size=0,
    max_size=30,
)


def _star(spark, rows, product_names, categories, states):
    period = [(int(d.strftime("%Y%m%d")), d) for d in DAYS]
    products = [(k, f"P{k % 3}", product_names[k % len(product_names)], categories[k % len(categories)], "S")
                for k in range(1, 4)]
    regions = [(k, "City", states[k % len(states)], "AB", "East", None) for k in range(1, 5)]
    fact = [(o, dk, dk, 1, p, r, 1, s, 1, d, pr, s) for (o, dk, p, r, s, d, pr) in rows]
    data = {
        "fct_sale": fact, "dim_period": period, "dim_customer": [(1, "C1", "N", "Consumer")],
        "dim_product": products, "dim_region": regions, "dim_shipmode": [(1, "Standard")],
    }
    dfs = {n: spark.createDataFrame(v, STAR_SCHEMAS[n]) for n, v in data.items()}
    return Star(dfs["fct_sale"], dfs["dim_period"], dfs["dim_customer"], dfs["dim_product"], dfs["dim_region"],
                dfs["dim_shipmode"])


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck), phases=QUICK)
@given(rows=fact_rows, product_names=st.lists(names, min_size=1, max_size=3),
       categories=st.lists(names, min_size=1, max_size=3), states=st.lists(names, min_size=1, max_size=3))
def test_key_first_equals_join_first(spark, rows, product_names, categories, states):
    star = _star(spark, rows, product_names, categories, states)
    by = ["productid", "productname", "state"]
    got = reports.statement(spark, star, by, DAYS[2], DAYS[15])
    lines = in_period(star, DAYS[2], DAYS[15]).join(star.product, "productkey").join(star.region, "regionkey")
    want = lines.groupBy(*by).agg(
        F.sum("sales").alias("total_sales"), F.count("orderid").alias("num_sales"),
        F.sum("discount").alias("total_discount"), F.sum("profit").alias("total_profit"),
        F.sum("cost").alias("total_cost"),
    ).select(*by, *STATEMENT_COLUMNS)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck), phases=QUICK)
@given(rows=fact_rows)
def test_breakdowns_add_up_on_clean_keys(spark, rows):
    star = _star(spark, rows, ["A", "B"], ["X", None], ["S1", "S2"])
    total = reports.totals(spark, star).first()["total_sales"]
    for report in (reports.sales_by_state, reports.report_by_subcategory, reports.sales_by_customersegment):
        values = [r["total_sales"] for r in report(spark, star).collect() if r["total_sales"] is not None]
        summed = sum(values) if values else None
        assert summed == total, report.__name__
