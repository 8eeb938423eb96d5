"""The approximate reports stay within their stated error of the exact answers."""

import math
import os

import pytest

from conftest import data_root, duck
from starload.plans.line_jobs import approx_line_amount_quantiles
from starload.plans.reports import CURRENT_CUSTOMERS_SQL, LATEST_LINES_SQL, PRODUCTS_SQL
from starload.plans.staging_jobs import approx_distinct_customers_by_month


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_distinct_customers_within_five_percent(spark, sf):
    d = os.path.join(data_root(), sf)
    exact = {r[0]: (r[1], r[2]) for r in duck(d).execute(
        "SELECT date_trunc('month', order_date)::DATE, count(DISTINCT customer_nk), count(*) FROM stg_orders "
        "WHERE order_date IS NOT NULL AND customer_nk IS NOT NULL GROUP BY 1").fetchall()}
    got = {r.month: (r.customers, r.rows) for r in approx_distinct_customers_by_month(spark, d).collect()}
    assert set(got) == set(exact)
    for m, (n, rows) in got.items():
        assert rows == exact[m][1]
        assert abs(n - exact[m][0]) <= 0.05 * exact[m][0]


def test_quantiles_within_one_percent_of_rank(spark, small_dir):
    sql = f"""WITH {CURRENT_CUSTOMERS_SQL}, {PRODUCTS_SQL}, {LATEST_LINES_SQL}
    SELECT p.category, CAST(l.quantity * l.unit_price AS DECIMAL(12,2)) AS amount
    FROM latest l JOIN cur c ON c.customer_nk = l.customer_nk JOIN prod p ON p.product_sku = l.product_sku
    WHERE l.order_date IS NOT NULL AND l.quantity IS NOT NULL AND l.unit_price IS NOT NULL"""
    groups = {}
    for cat, amount in duck(small_dir).execute(sql).fetchall():
        groups.setdefault(cat, []).append(amount)
    got = {r.category: r for r in approx_line_amount_quantiles(spark, small_dir).collect()}
    assert set(got) == set(groups)
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        assert got[cat].lines == n
        for q, v in ((0.5, got[cat].p50), (0.95, got[cat].p95)):
            lo = [i + 1 for i, x in enumerate(values) if x == v]
            assert lo, (cat, q, v)
            assert min(abs(r - q * n) for r in lo) <= max(0.01 * n, 1) + 1e-9 or math.isclose(q * n, lo[0])
