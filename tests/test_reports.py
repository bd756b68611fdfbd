"""The whole-report jobs: each writes its JSON report, returns a written
result table, and agrees with the single queries it is built from."""

import json
import os

import pytest

from cuvee.plans import basket, campaign, send_time, shipping
from cuvee.sources import reports
from cuvee.sources.reports import read_snapshot
from tests.helpers import as_dicts


def read_report(folder):
    parts = [f for f in os.listdir(folder) if f.startswith("part-") and f.endswith(".json")]
    docs = [json.loads(line) for f in parts for line in open(os.path.join(folder, f)) if line.strip()]
    assert len(docs) == 1
    return docs[0]


def test_subsidy_report_matches_summary(spark, sf001, scratch):
    got = shipping.subsidy_report(spark, sf001, report_path=f"{scratch}/report", result_path=f"{scratch}/rows")
    assert sorted(as_dicts(got), key=str) == sorted(as_dicts(shipping.subsidy_summary(spark, sf001)), key=str)
    doc = read_report(f"{scratch}/report")
    assert {p["period"] for p in doc["periods"]} == {"prior", "current"}
    assert "incremental_subsidy" in doc and "rate_stability" in doc


def test_promo_roi_report_matches_parts(spark, sf001, scratch):
    got = as_dicts(shipping.promo_roi_report(spark, sf001, report_path=f"{scratch}/report",
                                             result_path=f"{scratch}/rows"))
    assert len(got) == 1
    cohort = as_dicts(shipping.promo_cohort(spark, sf001))[0]
    assert got[0]["promo_orders"] == cohort["promo_orders"] and got[0]["shipped"] == cohort["shipped"]
    doc = read_report(f"{scratch}/report")
    assert doc["cohort"]["promo_orders"] == cohort["promo_orders"]
    assert {s["season"] for s in doc["seasonality"]} == {"air", "ground"}


def test_campaign_scorecard_matches_goal_attainment(spark, sf001, scratch):
    got = campaign.campaign_scorecard(spark, sf001, report_path=f"{scratch}/report",
                                      result_path=f"{scratch}/rows")
    assert as_dicts(got, "position") == as_dicts(campaign.goal_attainment(spark, sf001), "position")
    doc = read_report(f"{scratch}/report")
    assert {t["breakdown"] for t in doc["totals"]} == {"audience", "sku", "channel"}


def test_campaign_snapshot_rows_are_a_written_table(spark, sf001, scratch):
    rows = campaign.campaign_snapshot(spark, sf001, sink=f"{scratch}/sink", result_path=f"{scratch}/rows")
    again = spark.read.parquet(f"{scratch}/rows")
    assert sorted(as_dicts(rows), key=str) == sorted(as_dicts(again), key=str)
    assert read_snapshot(spark, f"{scratch}/sink").count() == 1


def test_the_old_snapshot_holds_until_the_new_one_is_complete(spark, scratch, monkeypatch):
    sink = f"{scratch}/sink"
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, sink)
    seen, write = [], reports.write_json_report

    def watched(document, path):
        seen.append(read_snapshot(spark, sink).first().n)
        write(document, path)
        seen.append(read_snapshot(spark, sink).first().n)
        if seen[-1] == 2:
            raise OSError("stopped while writing")

    reports.publish_snapshot(spark.sql("select 1 as n"), sink)
    monkeypatch.setattr(reports, "write_json_report", watched)
    reports.publish_snapshot(spark.sql("select 2 as n"), sink)
    with pytest.raises(OSError):
        reports.publish_snapshot(spark.sql("select 3 as n"), sink)
    assert seen == [1, 1, 2, 2] and read_snapshot(spark, sink).first().n == 2


def test_basket_and_send_time_reports(spark, sf001, scratch):
    row = as_dicts(basket.basket_report(spark, sf001, report_path=f"{scratch}/b", result_path=f"{scratch}/br"))
    kpis = as_dicts(basket.featured_kpis(spark, sf001))[0]
    assert row[0]["featured_units"] == kpis["units"] and row[0]["featured_orders"] == kpis["orders"]
    assert "all_magnums" in read_report(f"{scratch}/b")
    segs = as_dicts(send_time.send_time_report(spark, sf001, report_path=f"{scratch}/s",
                                               result_path=f"{scratch}/sr"), "segment")
    best = as_dicts(send_time.best_send_window(spark, sf001), "segment")
    assert set(segs) == set(best)
    assert all(segs[s]["window_start"] == best[s]["window_start"] for s in best)
    assert len(read_report(f"{scratch}/s")["legal_reach_by_hour"]) == 15


def test_basket_document_holds_the_report(spark, sf0001, scratch):
    doc = basket.basket_report_document(spark, sf0001, report_path=f"{scratch}/report").collect()[0]
    row = basket.basket_report(spark, sf0001, report_path=f"{scratch}/again", result_path=f"{scratch}/row").collect()[0]
    assert tuple(doc.window) == ("2026-08-14 07:00:00+00:00", "2026-09-01 07:00:00+00:00")
    assert tuple(doc.featured) == (row.featured_label, row.featured_skus, row.featured_units,
                                   float(row.featured_revenue), row.featured_orders)
    assert doc.attach.total_wine_in_orders == float(row.total_wine_in_orders)
    assert doc.depth_pct_3plus == {"featured magnums": row.pct_3plus_featured, "any magnum": row.pct_3plus_any}
    audit = [(r.sku, r.product_title, r.units, float(r.revenue), r.orders) for r in basket.magnum_audit(spark, sf0001).collect()]
    assert [tuple(m) for m in doc.all_magnums] == sorted(audit, key=lambda m: (-m[2], m[0].encode(), m[1].encode()))


def test_snapshot_document_holds_the_snapshot(spark, sf0001, scratch):
    doc = campaign.campaign_snapshot_document(spark, sf0001, sink=f"{scratch}/snapshot").collect()[0].asDict(recursive=True)
    rows = campaign.campaign_snapshot(spark, sf0001, dry_run=True, result_path=f"{scratch}/rows").collect()
    assert doc["window"] == {"start": "2026-07-14", "end": "2026-07-25"}
    for section in ("audiences", "sku", "channel", "daily"):
        expected = {r.key: r for r in rows if r.section == section}
        assert doc[section].keys() == expected.keys()
        assert all(value == expected[key][name] for key, cell in doc[section].items() for name, value in cell.items())
    totals = next(r for r in rows if r.section == "totals")
    assert doc["totals"] == {name: totals[name] for name in ("txn", "rev", "aov", "cvr")}
