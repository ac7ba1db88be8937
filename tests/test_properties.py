"""Property checks over generated text: cleaning is idempotent, digits-only keeps exactly the
ASCII digits, and the hash bucket is a pure function of the key."""

from __future__ import annotations

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recordflow.functions.hashing import hash_bucket
from recordflow.operators.cleansing import clean_and_score

TEXT = st.one_of(st.none(), st.text(alphabet=st.sampled_from(
    list(string.printable) + ["ß", "ﬁ", " ", "İ", "٣", "７", "Ł", "́"]), max_size=12))
ROWS = st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=1, max_size=60)
SCHEMA = "customer_id string, customer_name string, email string, phone string"


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_cleaning_is_idempotent_and_digits_are_ascii(spark, rows):
    df = spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)], SCHEMA)
    once = clean_and_score(df)
    twice = clean_and_score(once.drop("data_quality_score"))
    assert sorted(once.collect()) == sorted(twice.collect())
    for r, (_, _, phone) in zip(sorted(once.collect(), key=lambda x: int(x["customer_id"])), rows):
        assert r["phone"] == (None if phone is None else "".join(c for c in phone if c in "0123456789"))
        assert r["data_quality_score"] in (0.0, 0.5, 1.0)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(TEXT, min_size=1, max_size=80))
def test_bucket_is_a_function_of_the_key(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    a = {r["k"]: r["b"] for r in df.select("k", hash_bucket("k", 100).alias("b")).collect()}
    b = {r["k"]: r["b"] for r in df.repartition(7).select("k", hash_bucket("k", 100).alias("b")).collect()}
    assert a == b and all(0 <= v < 100 for v in a.values())
