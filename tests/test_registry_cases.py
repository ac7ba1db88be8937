"""Registry stages and aliases on a hand-worked log, and range-split numbering against row_number."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from recordflow.operators import history as h
from recordflow.operators.ranking import sequence_numbers


def _log(spark, envs):
    rows = [(i + 1, "m", f"run{i}", env, 0.8, f"runs:/run{i}/model", None) for i, env in enumerate(envs)]
    return spark.createDataFrame(rows, "seq long, model_name string, run_id string, environment string, "
                                       "accuracy double, source string, description string") \
        .withColumn("registered_at", F.current_timestamp())


def test_stages_and_aliases(spark):
    versions = h.model_versions(_log(spark, ["dev", "prod", "dev", "qa"]))
    stages = {r["version"]: r["current_stage"] for r in h.version_stages(versions).collect()}
    assert stages == {1: "Archived", 2: "Production", 3: "Archived", 4: "Staging"}
    aliases = {r["alias"]: r["version"] for r in h.champion_aliases(versions).collect()}
    assert aliases == {"prod_champion": 2, "dev_champion": 3, "qa_champion": 4}
    summary = h.registry_summary(versions).first()
    assert (summary["version_count"], summary["latest_version"], summary["latest_stage"]) == (4, 4, "Staging")


def test_one_live_version_per_stage(spark):
    rnd = random.Random(3)
    envs = [rnd.choice(["dev", "prod", "qa", "Prod"]) for _ in range(200)]
    stages = h.version_stages(h.model_versions(_log(spark, envs)))
    live = stages.where(F.col("current_stage") != "Archived").groupBy("current_stage").count().collect()
    assert all(r["count"] == 1 for r in live)


def test_sequence_numbers_equal_row_number(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("abc"), v) for v in rnd.sample(range(100000), 3000)]
    df = spark.createDataFrame(rows, "g string, seq long")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("seq")))
    for ranges in (1, 8, 64):
        got = sequence_numbers(df, ["g"], "seq", "n", ranges)
        assert sorted(got.collect()) == sorted(want.collect())


def test_top_k_with_and_without_groups(spark):
    from recordflow.operators.ranking import top_k
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 2), ("b", 5), ("b", 4)], "g string, v int")
    per_group = top_k(df, ["g"], [F.col("v").desc()], 2, "rank").collect()
    assert sorted((r["g"], r["v"], r["rank"]) for r in per_group) == [("a", 2, 2), ("a", 3, 1), ("b", 4, 2), ("b", 5, 1)]
    overall = top_k(df, [], [F.col("v").desc()], 3, "rank").collect()
    assert sorted((r["v"], r["rank"]) for r in overall) == [(3, 3), (4, 2), (5, 1)]


def test_running_sums_match_a_window_over_the_group(spark):
    from recordflow.operators.ranking import running_sums
    rnd = random.Random(9)
    rows = [(rnd.choice(["big"] * 8 + ["small", None]), v / 7, rnd.randint(0, 9)) for v in rnd.sample(range(9999), 2000)]
    df = spark.createDataFrame(rows, "g string, v double, w int")
    want = df.withColumn("sum", F.sum("w").over(Window.partitionBy("g").orderBy("v"))).collect()
    for ranges in (None, 1, 40):
        assert sorted(map(str, running_sums(df, ["g"], "v", {"sum": "w"}, ranges).collect())) == sorted(map(str, want))


def test_no_task_sorts_a_whole_group_without_broadcasts(spark):
    """One run with nearly all scores: its rows end up in many tasks, each with a share."""
    from recordflow.operators.ranking import running_sums
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.range(20000).select(F.lit("hot").alias("g"), "id", F.lit(1).alias("one"))
        summed = running_sums(df, ["g"], "id", {"n": "one"}, 64)
        shares = summed.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(shares) > 4 and max(r["count"] for r in shares) < 10000
