"""Ranking and threshold metrics of scored, labelled rows.

Input rows carry group columns (such as ``model_name``), a ``score`` and a 0/1 ``is_fraud``.
Everything is derived from per-(group, distinct score) counts, which partial aggregation builds
without moving rows; curve points come from running totals over that table in descending score
order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.exprs import null_share, safe_share
from riskframe.functions.ordered import running_totals, score_bucket_desc


def score_counts(scored: DataFrame, groups: Sequence[str], score: str = "score",
                 label: str = "is_fraud") -> DataFrame:
    """Per (group, distinct score): positives ``pos`` and negatives ``neg``."""
    return scored.groupBy(*groups, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("neg"))


def cumulative_counts(counts: DataFrame, groups: Sequence[str], score: str = "score") -> DataFrame:
    """Adds ``tp_at`` / ``fp_at`` = positives / negatives with score >= this score, ``point``
    (1 for the highest score) and class totals ``P`` and ``N`` per group."""
    run = running_totals(counts, groups, [F.col(score).desc()], score_bucket_desc(score),
                         sums={"tp_at": "pos", "fp_at": "neg"}, position="point")
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return run.join(totals, list(groups), "inner") if groups else run.crossJoin(F.broadcast(totals))


def ranking_areas(cum: DataFrame, groups: Sequence[str]) -> DataFrame:
    """ROC area (ties count half) and average precision per group; null when a class is absent."""
    g = cum.groupBy(*groups).agg(
        F.sum(F.col("neg").cast("double") * (2 * F.col("tp_at") - F.col("pos"))).alias("_auc2"),
        F.sum(F.col("pos") * F.col("tp_at") / (F.col("tp_at") + F.col("fp_at"))).alias("_ap"),
        F.max("P").alias("P"), F.max("N").alias("N"))
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    return g.select(
        *groups,
        F.when(ok, F.col("_auc2") / (2.0 * F.col("P") * F.col("N"))).alias("auc_roc"),
        F.when(ok, F.col("_ap") / F.col("P")).alias("auc_pr"))


def confusion_counts(scored: DataFrame, groups: Sequence[str], threshold: float = 0.5,
                     score: str = "score", label: str = "is_fraud") -> DataFrame:
    pred = F.col(score) >= threshold
    pos = F.col(label) == 1
    return scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("total_samples"),
        F.count_if(pos).alias("total_fraud"),
        F.count_if(~pos).alias("total_legitimate"),
        F.count_if(pred).alias("predicted_fraud"),
        F.count_if(pred & pos).alias("true_positives"),
        F.count_if(pred & ~pos).alias("false_positives"),
        F.count_if(~pred & ~pos).alias("true_negatives"),
        F.count_if(~pred & pos).alias("false_negatives"))


def _prf(tp, fp, fn):
    precision = safe_share(tp, tp + fp)
    recall = safe_share(tp, tp + fn)
    f1 = safe_share(2 * tp, 2 * tp + fp + fn)
    return precision, recall, f1


def classification_metrics(scored: DataFrame, groups: Sequence[str] = ("model_name",),
                           threshold: float = 0.5) -> DataFrame:
    groups = list(groups)
    conf = confusion_counts(scored, groups, threshold)
    areas = ranking_areas(cumulative_counts(score_counts(scored, groups), groups), groups)
    tp, fp, tn, fn = (F.col(c) for c in ("true_positives", "false_positives", "true_negatives", "false_negatives"))
    precision, recall, f1 = _prf(tp, fp, fn)
    j = conf.join(areas, groups, "left") if groups else conf.crossJoin(areas)
    return j.select(
        *groups,
        safe_share(tp + tn, F.col("total_samples")).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"), f1.alias("f1_score"),
        "auc_roc", "auc_pr",
        "total_samples", "total_fraud", "total_legitimate", "predicted_fraud",
        "true_positives", "false_positives", "true_negatives", "false_negatives")


def classification_report(scored: DataFrame, groups: Sequence[str] = ("model_name",),
                          threshold: float = 0.5) -> DataFrame:
    """Per group: Legitimate and Fraud rows, then accuracy, macro avg and weighted avg."""
    groups = list(groups)
    c = confusion_counts(scored, groups, threshold)
    tp, fp, tn, fn = (F.col(x) for x in ("true_positives", "false_positives", "true_negatives", "false_negatives"))
    p1, r1, f1 = _prf(tp, fp, fn)
    p0, r0, f0 = _prf(tn, fn, fp)
    n = F.col("total_samples")
    s0, s1 = F.col("total_legitimate"), F.col("total_fraud")
    acc = safe_share(tp + tn, n)

    def wavg(a, b):
        return safe_share(a * s0 + b * s1, n)

    def row(order, label, precision, recall, f1_score, support):
        return F.struct(F.lit(order).alias("o"), F.lit(label).alias("label"),
                        precision.cast("double").alias("precision"), recall.cast("double").alias("recall"),
                        f1_score.cast("double").alias("f1_score"), support.cast("bigint").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row(0, "Legitimate", p0, r0, f0, s0),
        row(1, "Fraud", p1, r1, f1, s1),
        row(2, "accuracy", none, none, acc, n),
        row(3, "macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row(4, "weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n))
    return (c.select(*groups, F.explode(rows).alias("r"))
            .select(*groups, "r.label", "r.precision", "r.recall", "r.f1_score",
                    F.col("r.support").cast("bigint").alias("support")))


def roc_curve(scored: DataFrame, groups: Sequence[str] = ("model_name",)) -> DataFrame:
    groups = list(groups)
    cum = cumulative_counts(score_counts(scored, groups), groups)
    pts = cum.select(*groups, F.col("point").cast("int").alias("point"),
                     F.col("score").alias("threshold"),
                     null_share("fp_at", "N").alias("fpr"), null_share("tp_at", "P").alias("tpr"))
    origin = scored.select(*groups).distinct().select(
        *groups, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(pts)


def pr_curve(scored: DataFrame, groups: Sequence[str] = ("model_name",)) -> DataFrame:
    groups = list(groups)
    cum = cumulative_counts(score_counts(scored, groups), groups)
    base = null_share("P", F.col("P") + F.col("N"))
    pts = cum.select(*groups, F.col("point").cast("int").alias("point"),
                     F.col("score").alias("threshold"),
                     (F.col("tp_at") / (F.col("tp_at") + F.col("fp_at"))).alias("precision"),
                     null_share("tp_at", "P").alias("recall"), base.alias("baseline"))
    totals = scored.groupBy(*groups).agg(F.count_if(F.col("is_fraud") == 1).alias("P"),
                                         F.count(F.lit(1)).alias("_rows"))
    end = totals.select(*groups, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"),
                        null_share("P", "_rows").alias("baseline"))
    return end.unionByName(pts)


def precision_at_recall(scored: DataFrame, groups: Sequence[str] = ("model_name",),
                        target_recall: float = 0.9) -> DataFrame:
    """Best precision among thresholds whose recall reaches the target; highest threshold on ties."""
    groups = list(groups)
    cum = cumulative_counts(score_counts(scored, groups), groups)
    ok = cum.where((F.col("P") > 0) & (F.col("tp_at") / F.col("P") >= F.lit(float(target_recall))))
    best = ok.groupBy(*groups).agg(F.max(F.struct(
        (F.col("tp_at") / (F.col("tp_at") + F.col("fp_at"))).alias("precision"),
        F.col("score").alias("threshold"),
        (F.col("tp_at") / F.col("P")).alias("recall"))).alias("b"))
    models = scored.select(*groups).distinct()
    j = models.join(best, groups, "left") if groups else models.crossJoin(best)
    return j.select(*groups, F.lit(float(target_recall)).alias("target_recall"),
                    F.col("b.precision").alias("precision"), F.col("b.recall").alias("recall"),
                    F.col("b.threshold").alias("threshold"))


def confusion_matrix(scored: DataFrame, groups: Sequence[str] = ("model_name",),
                     threshold: float = 0.5) -> DataFrame:
    groups = list(groups)
    c = confusion_counts(scored, groups, threshold)
    def cell(actual, predicted, count, n):
        return F.struct(F.lit(actual).alias("actual"), F.lit(predicted).alias("predicted"),
                        F.col(count).cast("bigint").alias("count"), F.col(n).cast("bigint").alias("n"))

    cells = F.array(cell(0, 0, "true_negatives", "total_legitimate"),
                    cell(0, 1, "false_positives", "total_legitimate"),
                    cell(1, 0, "false_negatives", "total_fraud"),
                    cell(1, 1, "true_positives", "total_fraud"))
    return (c.select(*groups, F.explode(cells).alias("c"))
            .select(*groups, F.col("c.actual").alias("actual"), F.col("c.predicted").alias("predicted"),
                    F.col("c.count").cast("bigint").alias("count"), null_share("c.count", "c.n").alias("share")))


THRESHOLD_STEPS = 20


def threshold_analysis(scored: DataFrame, groups: Sequence[str] = ("model_name",),
                       steps: int = THRESHOLD_STEPS) -> DataFrame:
    """Metrics at t = k / steps for k = 1 .. steps - 1, flagging score >= t.

    Each row is assigned to the highest threshold it reaches (exact comparison with the
    correctly rounded k / steps), so one aggregation replaces a pass per threshold.
    """
    groups = list(groups)
    s = F.col("score")
    k0 = F.floor(s * steps).cast("int")
    k1 = (F.when(s >= (k0 + 1) / F.lit(float(steps)), k0 + 1)
          .when(s < k0 / F.lit(float(steps)), k0 - 1).otherwise(k0))
    level = F.greatest(F.least(k1, F.lit(steps - 1)), F.lit(0))
    per = scored.withColumn("_k", level).groupBy(*groups, "_k").agg(
        F.count_if(F.col("is_fraud") == 1).alias("_kpos"), F.count_if(F.col("is_fraud") != 1).alias("_kneg"))
    spark = scored.sparkSession
    ks = spark.range(1, steps).select(F.col("id").cast("int").alias("k"))
    models = scored.groupBy(*groups).agg(F.count(F.lit(1)).alias("_rows"),
                                         F.count_if(F.col("is_fraud") == 1).alias("_npos"))
    grid = models.crossJoin(F.broadcast(ks))
    cond = [grid[g] == per[g] for g in groups] + [per["_k"] >= grid["k"]]
    j = grid.join(per, cond, "left").groupBy(*[grid[g] for g in groups], grid["k"], grid["_rows"], grid["_npos"]).agg(
        F.coalesce(F.sum("_kpos"), F.lit(0)).alias("tp"), F.coalesce(F.sum("_kneg"), F.lit(0)).alias("fp"))
    tp, fp = F.col("tp"), F.col("fp")
    fn = F.col("_npos") - tp
    precision, recall, f1 = _prf(tp, fp, fn)
    return j.select(*groups, (F.col("k") / F.lit(float(steps))).alias("threshold"),
                    precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
                    (tp + fp).cast("bigint").alias("flagged_claims"), tp.cast("bigint").alias("true_positives"),
                    fp.cast("bigint").alias("false_positives"),
                    safe_share(tp + fp, "_rows").alias("flag_rate"))
