"""Customers linked by shared contacts, against a search over all links; the raw catalog layout."""

from __future__ import annotations

import pytest

from recordflow.plans import customer_etl as etl
from recordflow.plans import customer_queries as cq


def _groups(rows):
    """Smallest key and size of each customer's group, by merging sets until nothing changes."""
    group = {r["customer_id"]: {r["customer_id"]} for r in rows}
    holder = {}
    for r in rows:
        email = "".join(c.lower() if c.isascii() else c for c in r["email"] or "")
        for contact in (("email", email), ("phone", r["phone"] if len(r["phone"] or "") >= 7 else "")):
            if not contact[1]:
                continue
            other = group[holder.setdefault(contact, r["customer_id"])]
            mine = group[r["customer_id"]]
            if mine is not other:
                mine |= other
                for c in other:
                    group[c] = mine
    return {c: (min(g), len(g)) for c, g in group.items()}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_groups_equal_a_search_over_all_links(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    customers = cq.customer_etl(spark, data_dir).where("customer_id IS NOT NULL").collect()
    got = cq.linked_customer_groups(spark, data_dir).collect()
    assert len(got) == len(customers)
    assert {r["customer_id"]: (r["group_id"], r["group_size"]) for r in got} == _groups(customers)


def test_catalog_table_needs_its_six_columns_and_keeps_others(spark):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS raw_layout")
    rows = spark.createDataFrame([("c1", "Ann", "a@b.c", "1", 1.0, "2026-01-01", "x")],
                                 "customer_id string, customer_name string, email string, phone string, "
                                 "amount double, created_at string, region string")
    rows.write.mode("overwrite").saveAsTable("raw_layout.raw")
    run = etl.run_customer_etl(etl.catalog_records(spark, "raw_layout.raw"), "raw_layout", raise_on_failure=False)
    assert run.final.first()["region"] == "x"
    rows.drop("email").write.mode("overwrite").saveAsTable("raw_layout.short")
    with pytest.raises(ValueError, match="email"):
        etl.catalog_records(spark, "raw_layout.short")


def test_stage_counts_show_rows_that_a_stage_loses(spark, monkeypatch, odd_dir):
    whole = {r["stage"]: (r["rows_in"], r["rows_out"]) for r in cq.stage_row_counts(spark, odd_dir).collect()}
    load = etl.load
    monkeypatch.setattr(etl, "load", lambda rows, as_of=None: load(rows, as_of).where("is_active"))
    short = {r["stage"]: (r["rows_in"], r["rows_out"]) for r in cq.stage_row_counts(spark, odd_dir).collect()}
    assert short["transform"] == whole["transform"] and short["load"][1] < whole["load"][1] == whole["load"][0]
