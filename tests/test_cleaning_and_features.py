"""Cleaning, scoring and feature edge cases on rows built here (all values made up for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F

from recordflow.operators.cleansing import clean_and_score
from recordflow.operators.features import feature_table, split_assignment
from recordflow.plans.customer_etl import final_rows

# name in, email in, phone in -> name out, email out, phone out, score, name length, has_email, has_phone
CASES = [
    ("  ann lee ", " A@example.org ", "+1-555-0101", "ANN LEE", "A@example.org", "15550101", 1.0, 7, 1, 1),
    (None, "b@example.org", None, "UNKNOWN", "b@example.org", None, 0.5, 7, 1, 0),
    ("cy", None, "n/a", "CY", None, "", 0.5, 2, 0, 1),
    (None, None, "(02) 33", "UNKNOWN", None, "0233", 0.0, 7, 0, 1),
    (" unknown ", "e@example.org", None, "UNKNOWN", "e@example.org", None, 0.5, 7, 1, 0),
    ("   ", "", "", "", "", "", 1.0, 0, 1, 1),
    ("straße", None, None, "STRASSE", None, None, 0.5, 7, 0, 0),
    ("\tal ", None, None, "\tAL", None, None, 0.5, 3, 0, 0),
    ("aﬁ", "x@y", "１２３ ٤٥", "AFI", "x@y", "", 1.0, 3, 1, 1),
]


def _raw(spark):
    rows = [(f"K{i}", c[0], c[1], c[2], 10.0, "2026-01-01T00:00:00", "20260101-00", None)
            for i, c in enumerate(CASES)]
    return spark.createDataFrame(rows, "customer_id string, customer_name string, email string, phone string, "
                                       "amount double, created_at string, batch_id string, ingested_at timestamp")


def test_cleaning_cases(spark):
    got = {r["customer_id"]: r for r in clean_and_score(_raw(spark)).collect()}
    for i, c in enumerate(CASES):
        r = got[f"K{i}"]
        assert (r["customer_name"], r["email"], r["phone"], r["data_quality_score"]) == c[3:7], c


def test_cleaning_is_idempotent(spark):
    once = clean_and_score(_raw(spark))
    twice = clean_and_score(once.drop("data_quality_score"))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_feature_columns(spark):
    feats = {r["customer_id"]: r for r in feature_table(final_rows(_raw(spark), as_of="2026-08-01")).collect()}
    for i, c in enumerate(CASES):
        r = feats[f"K{i}"]
        assert (r["customer_name_length"], r["has_email"], r["has_phone"]) == c[7:], c
        assert r["target"] == (1 if c[6] >= 0.8 else 0)


def test_hash_split_examples(spark):
    keys = spark.createDataFrame([("CUST_000000",), ("CUST_000001",), ("CUST_000004",), (None,)], "customer_id string")
    got = {r["customer_id"]: (r["bucket"], r["split"]) for r in split_assignment(keys).collect()}
    assert got["CUST_000000"] == (49, "train")
    assert got["CUST_000001"] == (80, "train")
    assert got["CUST_000004"] == (2, "test")
    assert got[None] == (42, "train")
    hashed = keys.select("customer_id", F.hash("customer_id").alias("h")).collect()
    assert {r["customer_id"]: r["h"] for r in hashed}["CUST_000000"] == 1490749149


def test_split_does_not_depend_on_partitioning(spark, sf001):
    from recordflow.plans.customer_queries import customer_records
    keys = customer_records(spark, sf001).select("customer_id").distinct()
    a = split_assignment(keys).collect()
    b = split_assignment(keys.repartition(17)).collect()
    assert sorted(a, key=str) == sorted(b, key=str)


def test_survivor_prefers_score_then_created_then_arrival(spark):
    rows = [  # made-up versions of one customer
        ("K", "ann", None, None, 1.0, "2026-01-02", "b1", "2026-03-01 00:00:00"),
        ("K", "ann", "a@x", None, 2.0, "2026-01-01", "b2", "2026-02-01 00:00:00"),
        ("K", "ann", "a@x", None, 3.0, "2026-01-01", "b0", "2026-02-01 00:00:00"),
        ("K", "ann", "a@x", None, 4.0, None, "b0", "2026-04-01 00:00:00"),
        (None, "x", None, None, 5.0, None, "b0", "2026-04-01 00:00:00"),
        (None, "y", "e", None, 6.0, None, "b0", "2026-04-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "customer_id string, customer_name string, email string, phone string, "
                                     "amount double, created_at string, batch_id string, ingested_at string") \
        .withColumn("ingested_at", F.to_timestamp("ingested_at"))
    out = {r["customer_id"]: r for r in final_rows(df, as_of="2026-08-01").collect()}
    assert len(out) == 2
    assert out["K"]["amount"] == 3.0  # best score, greatest created_at, same arrival, smallest batch
    assert out[None]["amount"] == 6.0
