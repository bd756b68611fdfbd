"""The approximate queries against exact brute-force answers over the same
tables, within each query's stated error."""

import os
from importlib import resources

import duckdb
import pytest

from cuvee.plans import approx
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def folder(scale):
    return data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def exact(scale, tail):
    """Run ``tail`` after the typed-export views over the tables of ``scale``."""
    prelude = resources.files("cuvee.plans.sql").joinpath("_typed_exports.sql").read_text(encoding="utf-8")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder(scale)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder(scale)}/{f}')")
    return con.sql(prelude + tail).fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_customers_by_month_within_five_percent(spark, scale):
    got = {(r["channel"], r["month"]): r for r in approx.approx_customers_by_month(spark, folder(scale)).collect()}
    want = exact(scale, """
        SELECT channel, CAST(date_trunc('month', paid_at) AS DATE), count(*), count(DISTINCT customer_id)
        FROM orders_t WHERE payment_status = 'Paid' AND paid_at IS NOT NULL AND customer_id <> ''
        GROUP BY ALL""")
    assert set(got) == {(c, m) for c, m, _, _ in want}
    for c, m, orders, customers in want:
        assert got[(c, m)]["orders"] == orders
        assert got[(c, m)]["customers"] == float(round(got[(c, m)]["customers"]))
        assert abs(got[(c, m)]["customers"] - customers) <= 0.05 * customers


@pytest.mark.parametrize("scale", SCALES)
def test_shipping_quantiles_are_charges_of_the_right_rank(spark, scale):
    got = {r["state"]: r for r in approx.approx_shipping_quantiles(spark, folder(scale)).collect()}
    charges = exact(scale, """
        SELECT ship_to_state_code, list(shipping_total ORDER BY shipping_total)
        FROM flags WHERE is_shipped AND shipping_total >= 2.00 GROUP BY 1""")
    assert set(got) == {s for s, _ in charges}
    for state, values in charges:
        n = len(values)
        assert got[state]["n"] == n
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            q = got[state][name]
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, (state, name)
            assert min(abs(r - p * n) for r in ranks) <= max(0.01 * n, 1), (state, name)


@pytest.mark.parametrize("scale", SCALES)
def test_top_skus_match_exact_units(spark, scale):
    got = {r["sku"]: r["est_units"] for r in approx.approx_top_skus(spark, folder(scale)).collect()}
    units = dict(exact(scale, "SELECT sku, sum(quantity) FROM lines_t WHERE payment_status = 'Paid' GROUP BY sku"))
    total = sum(units.values())
    ranked = sorted(units.values(), reverse=True)
    assert len(got) == min(20, len(units))
    twentieth = ranked[min(20, len(ranked)) - 1]
    for sku, est in got.items():
        assert abs(est - units[sku]) <= 0.001 * total
        assert units[sku] >= twentieth - 0.002 * total
    for sku, u in units.items():
        if u > twentieth + 0.002 * total:
            assert sku in got
