"""Classification metrics from scored rows, per group (usually per run).

Everything derives from one keyed aggregate, ``(group, actual, predicted) ->
n``: a few rows per run however many predictions there are, so the metrics
cost one scan and one small shuffle. A run's classes are the values that
occur as label or prediction among its counted rows (NULL labels are not
counted). A class never predicted has precision 0, never labelled recall 0.

The exact ROC area counts labels per ``(group, score)`` and needs, for every
score, the negatives below it: a running sum that splits a large group over
many tasks. The approximate area needs one aggregate of quantile sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.ranking import running_sums


def confusion_counts(pred: DataFrame, by: Sequence[str] = ("run_id",), label: str = "label",
                     prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """Non-empty cells ``(by..., actual, predicted, n)``; NULL labels ignored, repeats counted.

    With ``weight``, a row counts as many times as that column says.
    """
    return pred.where(F.col(label).isNotNull()).groupBy(
        *by, F.col(label).alias("actual"), F.col(prediction).alias("predicted")
    ).agg((F.sum(weight).cast("long") if weight else F.count(F.lit(1))).alias("n"))


def class_totals(cells: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per class: support (labelled), predicted count and true positives, with P, R, F1."""
    sides = cells.select(*by, F.explode(F.array(
        F.struct(F.col("actual").alias("cls"), F.col("n").alias("support"), F.lit(0).cast("long").alias("predicted_n"),
                 F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(F.lit(0)).cast("long").alias("tp")),
        F.struct(F.col("predicted").alias("cls"), F.lit(0).cast("long").alias("support"),
                 F.col("n").cast("long").alias("predicted_n"), F.lit(0).cast("long").alias("tp")),
    )).alias("s")).select(*by, "s.*")
    totals = sides.groupBy(*by, "cls").agg(
        F.sum("support").alias("support"), F.sum("predicted_n").alias("predicted_n"), F.sum("tp").alias("tp"))
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted_n")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    totals = totals.withColumns({"precision": precision, "recall": recall})
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return totals.withColumn("f1", f1)


def classification_metrics(pred: DataFrame, by: Sequence[str] = ("run_id",), label: str = "label",
                           prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """Per group: rows, accuracy and support-weighted precision, recall and F1; ``weight`` as for the counts."""
    per_class = class_totals(confusion_counts(pred, by, label, prediction, weight), by)
    rows = F.sum("support")
    return per_class.groupBy(*by).agg(
        rows.cast("long").alias("rows"),
        (F.sum("tp") / rows).alias("accuracy"),
        (F.sum(F.col("precision") * F.col("support")) / rows).alias("weighted_precision"),
        (F.sum(F.col("recall") * F.col("support")) / rows).alias("weighted_recall"),
        (F.sum(F.col("f1") * F.col("support")) / rows).alias("weighted_f1"),
    ).where(F.col("rows") > 0)


def confusion_matrix(pred: DataFrame, by: Sequence[str] = ("run_id",), label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Every ``(actual, predicted)`` pair of a group's classes, zero cells included.

    The non-empty cells of a group, a handful, are gathered in one row and
    the missing pairs added there, so the predictions are read once.
    """
    cells = confusion_counts(pred, by, label, prediction).groupBy(*by).agg(
        F.collect_list(F.struct("actual", "predicted", "n")).alias("cells"))
    classes = F.array_sort(F.array_compact(F.array_distinct(F.concat("cells.actual", "cells.predicted"))))
    pairs = F.flatten(F.transform(classes, lambda a: F.transform(classes, lambda p: F.struct(a.alias("actual"), p.alias("predicted")))))
    number = F.aggregate(F.filter("cells", lambda c: (c["actual"] == F.col("pair.actual")) & (c["predicted"] == F.col("pair.predicted"))),
                         F.lit(0).cast("long"), lambda total, c: total + c["n"])
    return cells.select(*by, "cells", F.explode(pairs).alias("pair")).select(*by, "pair.actual", "pair.predicted", number.alias("n"))


def confusion_percent(matrix: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Each cell as a percentage of its actual class (NULL when that class has no rows)."""
    row_total = F.sum("n").over(Window.partitionBy(*by, "actual"))
    return matrix.withColumn("pct", F.try_divide(F.col("n") * F.lit(100.0), row_total))


def classification_report(pred: DataFrame, by: Sequence[str] = ("run_id",), label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Per class precision/recall/F1/support plus accuracy, macro and weighted rows."""
    per_class = class_totals(confusion_counts(pred, by, label, prediction), by)
    class_rows = per_class.select(*by, F.col("cls").cast("string").alias("row_label"), "precision",
                                  "recall", F.col("f1").alias("f1_score"), F.col("support").cast("long").alias("support"))
    rows = F.sum("support")
    summary = per_class.groupBy(*by).agg(
        rows.cast("long").alias("rows"),
        (F.sum("tp") / rows).alias("accuracy"),
        F.avg("precision").alias("macro_p"), F.avg("recall").alias("macro_r"), F.avg("f1").alias("macro_f1"),
        (F.sum(F.col("precision") * F.col("support")) / rows).alias("w_p"),
        (F.sum(F.col("recall") * F.col("support")) / rows).alias("w_r"),
        (F.sum(F.col("f1") * F.col("support")) / rows).alias("w_f1"),
    ).where(F.col("rows") > 0)
    summary_rows = summary.select(*by, F.inline(F.array(
        F.struct(F.lit("accuracy").alias("row_label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), F.col("accuracy").alias("f1_score"),
                 F.col("rows").alias("support")),
        F.struct(F.lit("macro avg").alias("row_label"), F.col("macro_p").alias("precision"),
                 F.col("macro_r").alias("recall"), F.col("macro_f1").alias("f1_score"), F.col("rows").alias("support")),
        F.struct(F.lit("weighted avg").alias("row_label"), F.col("w_p").alias("precision"),
                 F.col("w_r").alias("recall"), F.col("w_f1").alias("f1_score"), F.col("rows").alias("support")),
    )))
    return class_rows.unionByName(summary_rows)


def accuracy_gate(pred: DataFrame, minimum: float = 0.75, by: Sequence[str] = ("run_id",),
                  label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: accuracy, threshold and ``PASSED`` when accuracy >= threshold (inclusive)."""
    counted = pred.where(F.col(label).isNotNull())
    acc = counted.groupBy(*by).agg(
        (F.count_if(F.col(label) == F.col(prediction)) / F.count(F.lit(1))).alias("accuracy"))
    return acc.select(*by, "accuracy", F.lit(float(minimum)).alias("threshold"),
                      F.when(F.col("accuracy") >= F.lit(minimum), F.lit("PASSED")).otherwise(F.lit("FAILED"))
                      .alias("status"))


def _counted(pred: DataFrame, label: str, score: str) -> DataFrame:
    return pred.where(F.col(label).isNotNull() & F.col(score).isNotNull())


def exact_roc_auc(pred: DataFrame, by: Sequence[str] = ("run_id",), label: str = "label",
                  score: str = "score", ranges: int | None = None) -> DataFrame:
    """Exact ROC area per group with tied scores counted half; NULL with one class only.

    ``sum over distinct s of pos(s) * (neg below s + neg(s) / 2) / (P * N)``.
    One read of the input gives counts per score; the negatives up to a score
    are a running sum that splits large groups into score ranges.
    """
    per_score = _counted(pred, label, score).groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    ranked = running_sums(per_score, by, "score", {"upto": "neg"}, ranges)
    totals = ranked.groupBy(*by).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("upto") - F.col("neg") / 2.0)).alias("wins"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return totals.select(*by, "positives", "negatives", F.when(pairs > 0, F.col("wins") / pairs).alias("auc"))


def score_sketches(pred: DataFrame, by: Sequence[str] = ("run_id",), label: str = "label", score: str = "score",
                   size: int = 8192) -> DataFrame:
    """Per group the counted rows of each class and a KLL sketch of its scores: ``positives, negatives, pos, neg``.

    Sketches of later rows can be stored beside earlier ones and merged by
    :func:`sketched_roc_auc`, without reading the scores again. A sketch
    misjudges a score's rank by 0.07 percent of its rows with the default size.
    """
    sketch = lambda cls: F.kll_sketch_agg_double(F.when(F.col(label) == cls, F.col(score).cast("double")), size)
    return _counted(pred, label, score).groupBy(*by).agg(
        F.count_if(F.col(label) == 1).alias("positives"), F.count_if(F.col(label) == 0).alias("negatives"),
        F.count(F.lit(1)).alias("rows"), sketch(1).alias("pos"), sketch(0).alias("neg"))


def _area(pos: pd.Series, neg: pd.Series) -> pd.Series:
    """The share of pairs of sorted scores that the positive wins; ties count half."""
    return pd.Series([None if p is None or n is None else
                      (np.searchsorted(n, p, "left").sum() + np.searchsorted(n, p, "right").sum()) / (2 * len(p) * len(n))
                      for p, n in zip(pos, neg)], dtype="float64")


def sketched_roc_auc(sketches: DataFrame, by: Sequence[str] = ("run_id",), points: int = 400) -> DataFrame:
    """Approximate ROC area per group from one or more rows of :func:`score_sketches`; NULL with one class only.

    Each class is stood for by its quantiles at ``(i - 0.5) / points``. Their
    share at or below any value differs from the class's own by at most
    ``1 / (2 * points)`` plus the sketch's error, and the area by at most the
    sum over both classes: 0.004 with the defaults. Only the quantiles of a
    group, one row, go through Python.
    """
    merged = sketches.groupBy(*by).agg(*[F.sum(c).alias(c) for c in ("positives", "negatives", "rows")],
                                       F.kll_merge_agg_double("pos").alias("pos"), F.kll_merge_agg_double("neg").alias("neg"))
    at = F.array(*[F.lit((i + 0.5) / points) for i in range(points)])
    quantiles = lambda rows, sketch: F.when(F.col(rows) > 0, F.kll_sketch_get_quantile_double(sketch, at))
    area = F.pandas_udf(_area, "double")(quantiles("positives", "pos"), quantiles("negatives", "neg"))
    return merged.select(*by, "rows", area.alias("approx_auc"))


def binned_roc_auc(pred: DataFrame, by: Sequence[str] = ("run_id",), label: str = "label", score: str = "score") -> DataFrame:
    """Approximate ROC area per group, within 0.005 of the exact area, from one aggregate and no ordering."""
    return sketched_roc_auc(score_sketches(pred, by, label, score), by)


def calibration_table(pred: DataFrame, by: Sequence[str] = ("run_id",), label: str = "label",
                      score: str = "score", bins: int = 10) -> DataFrame:
    """Reliability table: per group and equal-width score bin, rows, mean score and positive rate.

    A well calibrated model has a positive rate close to the bin's mean
    score. Scores of 1.0 fall in the top bin; rows without label or score
    are not counted. One aggregate, no ordering.
    """
    counted = _counted(pred, label, score)
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    return counted.groupBy(*by, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(score).alias("mean_score"),
        F.avg((F.col(label) == 1).cast("double")).alias("positive_rate"),
    ).withColumn("bin_low", F.col("bin") / F.lit(float(bins))) \
        .select(*by, "bin", "bin_low", "rows", "mean_score", "positive_rate")


def threshold_sweep(pred: DataFrame, by: Sequence[str] = ("run_id",), label: str = "label",
                    score: str = "score", steps: int = 10) -> DataFrame:
    """Precision and recall of class 1 when predicting 1 for score >= t, for t = 1/steps .. (steps-1)/steps.

    Rows are counted per band between consecutive thresholds; a running sum
    from the top band gives, for each threshold, the positives and negatives
    scoring at or above it -- no row is repeated per threshold. Precision is
    NULL when nothing scores at or above the threshold, recall NULL without
    positives.
    """
    counted = _counted(pred, label, score)
    band = F.least(F.greatest(F.floor(F.col(score) * steps + F.lit(1e-9)), F.lit(0)), F.lit(steps)).cast("int")
    bands = counted.groupBy(*by, band.alias("band")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    # every threshold k in 1..steps-1 needs a row even when no score falls in band k
    found = bands.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("band", F.struct("pos", "neg")))).alias("bands"))
    count = lambda name: F.coalesce(F.col("bands")[F.col("band")][name], F.lit(0))
    full = found.select(*by, "bands", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("band")) \
        .withColumns({"pos": count("pos"), "neg": count("neg")})
    above = Window.partitionBy(*by).orderBy(F.col("band").desc()).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*by)
    swept = full.withColumns({
        "tp": F.sum("pos").over(above), "fp": F.sum("neg").over(above), "positives": F.sum("pos").over(total)})
    return swept.where((F.col("band") >= 1) & (F.col("band") < steps)).select(
        *by, (F.col("band") / F.lit(float(steps))).alias("threshold"),
        F.col("tp").cast("long").alias("true_positives"), F.col("fp").cast("long").alias("false_positives"),
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("positives")).alias("recall"))


def _metric(pred: DataFrame, column: str, by: Sequence[str], label: str, prediction: str) -> DataFrame:
    return classification_metrics(pred, by, label, prediction).select(*by, column)


def accuracy(pred: DataFrame, by: Sequence[str] = ("run_id",), label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """Correct rows over counted rows, per group."""
    return _metric(pred, "accuracy", by, label, prediction)


def weighted_precision(pred: DataFrame, by: Sequence[str] = ("run_id",), label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """Class precision weighted by true support (a never-predicted class scores 0), per group."""
    return _metric(pred, "weighted_precision", by, label, prediction)


def weighted_recall(pred: DataFrame, by: Sequence[str] = ("run_id",), label: str = "label",
                    prediction: str = "prediction") -> DataFrame:
    """Class recall weighted by support; always equal to accuracy."""
    return _metric(pred, "weighted_recall", by, label, prediction)


def weighted_f1(pred: DataFrame, by: Sequence[str] = ("run_id",), label: str = "label",
                prediction: str = "prediction") -> DataFrame:
    """Support-weighted mean of class F1 (not the harmonic mean of the weighted P and R)."""
    return _metric(pred, "weighted_f1", by, label, prediction)
