"""Evaluation and scoring-report jobs over logged model scores.

The scored set is ``model_scores`` with null scores dropped and repeated rows once; a claim's
label comes from the claim history (1 if any record says fraud, else 0 if any says legitimate),
and claims without a label are left out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators import calibration, metrics, sampling, scoring
from riskframe.session import scratch_path
from riskframe.sources.tables import (CLAIM_LABELS_CTE, CURRENT_CLAIMS_CTE, load_current_claims,
                                      read_scores, scored_with_labels)


def classification_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return metrics.classification_metrics(scored_with_labels(spark, data_dir), ["model_name"], threshold)


def classification_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return metrics.classification_report(scored_with_labels(spark, data_dir), ["model_name"], threshold)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(scored_with_labels(spark, data_dir), ["model_name"])


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pr_curve(scored_with_labels(spark, data_dir), ["model_name"])


def precision_at_recall(spark: SparkSession, data_dir: str, target_recall: float = 0.9) -> DataFrame:
    return metrics.precision_at_recall(scored_with_labels(spark, data_dir), ["model_name"], target_recall)


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return metrics.confusion_matrix(scored_with_labels(spark, data_dir), ["model_name"], threshold)


def threshold_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_analysis(scored_with_labels(spark, data_dir), ["model_name"])


def calibrate_scores(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Per model and logged score: its claims, the fraudulent ones, and the share of fraud that it stands for.

    The steps are saved to ``output_path`` (a new folder under the shared checkpoint folder by
    default); :func:`riskframe.operators.calibration.calibrated` applies them to new scores.
    """
    scored = scored_with_labels(spark, data_dir)
    path = output_path or scratch_path(spark, "calibration", uuid.uuid4().hex)
    calibration.fit_calibration(scored).write.mode("overwrite").parquet(path)
    counted = scored.groupBy("model_name", "score").agg(F.count("*").alias("claims"), F.sum(F.col("is_fraud").cast("long")).alias("fraud_claims"))
    return calibration.calibrated(counted, spark.read.parquet(path))


def fold_scores(spark: SparkSession, data_dir: str, k: int = 5, seed: str = "eval-folds") -> DataFrame:
    scored = scored_with_labels(spark, data_dir)
    return sampling.stratified_folds(scored, k, seed, groups=["model_name"], first=1)


def fold_metrics(spark: SparkSession, data_dir: str, k: int = 5, threshold: float = 0.5) -> DataFrame:
    """Per (model, fold): ROC and PR areas and precision / recall / F1 at the threshold."""
    m = metrics.classification_metrics(fold_scores(spark, data_dir, k), ["model_name", "fold"], threshold)
    return m.select("model_name", "fold", "auc_roc", "auc_pr", F.col("f1_score").alias("f1"),
                    "precision", "recall")


def fold_summary(folds: DataFrame) -> DataFrame:
    """Mean and sample std of the fold areas and F1 per model."""
    return folds.groupBy("model_name").agg(
        F.avg("auc_roc").alias("mean_auc_roc"), F.stddev_samp("auc_roc").alias("std_auc_roc"),
        F.avg("auc_pr").alias("mean_auc_pr"), F.stddev_samp("auc_pr").alias("std_auc_pr"),
        F.avg("f1").alias("mean_f1"), F.stddev_samp("f1").alias("std_f1"))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_with_labels(spark, data_dir)
    m = metrics.classification_metrics(scored, ["model_name"])
    p = metrics.precision_at_recall(scored, ["model_name"], 0.9)
    j = m.join(p.select("model_name", F.col("precision").alias("precision_at_90_recall")), "model_name", "left")
    w = Window.orderBy(F.col("auc_pr").desc_nulls_last(), F.col("model_name").asc())
    return j.select("model_name", "auc_roc", "auc_pr", "precision_at_90_recall", "f1_score",
                    F.row_number().over(w).cast("int").alias("rank"))


def risk_bands(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return scoring.risk_bands(read_scores(spark, data_dir), threshold)


def top_risk_claims(spark: SparkSession, data_dir: str, top_n: int = 100) -> DataFrame:
    return scoring.top_risk_claims(read_scores(spark, data_dir), top_n)


def scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.scoring_summary(read_scores(spark, data_dir), ["model_name"])


def provider_risk_ranking(spark: SparkSession, data_dir: str, model: str = "stack") -> DataFrame:
    scores = read_scores(spark, data_dir).where(F.col("model_name") == model)
    return scoring.provider_risk_ranking(scores, load_current_claims(spark, data_dir))


_SCORED = "WITH " + CLAIM_LABELS_CTE.strip()

_DIST = """,
ds AS (SELECT model_name, score, sum(is_fraud) AS pos, count(*) - sum(is_fraud) AS neg
       FROM scored GROUP BY model_name, score),
cum AS (
  SELECT model_name, score, pos, neg,
         sum(pos) OVER w AS tp_at, sum(neg) OVER w AS fp_at,
         CAST(row_number() OVER w AS INTEGER) AS point,
         sum(pos) OVER (PARTITION BY model_name) AS p_all, sum(neg) OVER (PARTITION BY model_name) AS n_all
  FROM ds WINDOW w AS (PARTITION BY model_name ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

CLASSIFICATION_METRICS_SQL = _SCORED + """,
ranks AS (
  SELECT model_name, is_fraud,
         rank() OVER (PARTITION BY model_name ORDER BY score)
           + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2.0 AS ar
  FROM scored
),
auc AS (
  SELECT model_name, count(*) FILTER (WHERE is_fraud = 1) AS p, count(*) FILTER (WHERE is_fraud = 0) AS q,
         sum(ar) FILTER (WHERE is_fraud = 1) AS rs
  FROM ranks GROUP BY model_name
)""" + _DIST + """,
ap AS (SELECT model_name, sum(pos * tp_at / (tp_at + fp_at)) / nullif(sum(pos), 0) AS ap FROM cum GROUP BY model_name),
conf AS (
  SELECT model_name, count(*) AS n,
         count(*) FILTER (WHERE is_fraud = 1) AS tf, count(*) FILTER (WHERE is_fraud = 0) AS tl,
         count(*) FILTER (WHERE score >= 0.5) AS pf,
         count(*) FILTER (WHERE score >= 0.5 AND is_fraud = 1) AS tp,
         count(*) FILTER (WHERE score >= 0.5 AND is_fraud = 0) AS fp,
         count(*) FILTER (WHERE score < 0.5 AND is_fraud = 0) AS tn,
         count(*) FILTER (WHERE score < 0.5 AND is_fraud = 1) AS fn
  FROM scored GROUP BY model_name
)
SELECT model_name,
       CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1_score,
       CASE WHEN p > 0 AND q > 0 THEN (rs - p * (p + 1) / 2.0) / (p * q) END AS auc_roc,
       CASE WHEN p > 0 AND q > 0 THEN ap END AS auc_pr,
       n AS total_samples, tf AS total_fraud, tl AS total_legitimate, pf AS predicted_fraud,
       tp AS true_positives, fp AS false_positives, tn AS true_negatives, fn AS false_negatives
FROM conf JOIN auc USING (model_name) JOIN ap USING (model_name)"""

CLASSIFICATION_REPORT_SQL = _SCORED + """,
c AS (
  SELECT model_name, count(*) AS n,
         count(*) FILTER (WHERE is_fraud = 1) AS s1, count(*) FILTER (WHERE is_fraud = 0) AS s0,
         count(*) FILTER (WHERE score >= 0.5 AND is_fraud = 1) AS tp,
         count(*) FILTER (WHERE score >= 0.5 AND is_fraud = 0) AS fp,
         count(*) FILTER (WHERE score < 0.5 AND is_fraud = 0) AS tn,
         count(*) FILTER (WHERE score < 0.5 AND is_fraud = 1) AS fn
  FROM scored GROUP BY model_name
), m AS (
  SELECT *,
    CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
    CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
    CASE WHEN 2 * tn + fn + fp = 0 THEN 0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f0,
    CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END AS acc
  FROM c
)
SELECT model_name, 'Legitimate' AS label, p0 AS precision, r0 AS recall, f0 AS f1_score, s0 AS support FROM m
UNION ALL SELECT model_name, 'Fraud', p1, r1, f1, s1 FROM m
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, acc, n FROM m
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM m
UNION ALL SELECT model_name, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f0 * s0 + f1 * s1) / n, n FROM m"""

ROC_CURVE_SQL = _SCORED + _DIST + """
SELECT DISTINCT model_name, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM scored
UNION ALL
SELECT model_name, point, score, CASE WHEN n_all > 0 THEN fp_at / n_all END,
       CASE WHEN p_all > 0 THEN tp_at / p_all END FROM cum"""

PR_CURVE_SQL = _SCORED + _DIST + """
SELECT model_name, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 1.0 AS precision, 0.0 AS recall,
       sum(is_fraud) / count(*) AS baseline FROM scored GROUP BY model_name
UNION ALL
SELECT model_name, point, score, tp_at / (tp_at + fp_at), CASE WHEN p_all > 0 THEN tp_at / p_all END,
       p_all / (p_all + n_all) FROM cum"""

PRECISION_AT_RECALL_SQL = _SCORED + _DIST + """,
ok AS (
  SELECT model_name, tp_at / (tp_at + fp_at) AS precision, tp_at / p_all AS recall, score AS threshold
  FROM cum WHERE p_all > 0 AND tp_at / p_all >= 0.9
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY precision DESC, threshold DESC) = 1
)
SELECT m.model_name, 0.9 AS target_recall, precision, recall, threshold
FROM (SELECT DISTINCT model_name FROM scored) m LEFT JOIN ok USING (model_name)"""

CONFUSION_MATRIX_SQL = _SCORED + """,
grid AS (SELECT model_name, a.actual, p.predicted FROM (SELECT DISTINCT model_name FROM scored)
         CROSS JOIN (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) p(predicted)),
cells AS (SELECT model_name, is_fraud AS actual, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS predicted,
                 count(*) AS n FROM scored GROUP BY ALL),
cls AS (SELECT model_name, is_fraud AS actual, count(*) AS m FROM scored GROUP BY ALL)
SELECT g.model_name, CAST(g.actual AS INTEGER) AS actual, CAST(g.predicted AS INTEGER) AS predicted,
       CAST(coalesce(n, 0) AS BIGINT) AS count, coalesce(n, 0) / m AS share
FROM grid g LEFT JOIN cells USING (model_name, actual, predicted) LEFT JOIN cls USING (model_name, actual)"""

THRESHOLD_ANALYSIS_SQL = _SCORED + """,
t AS (SELECT k / 20.0 AS threshold FROM range(1, 20) r(k)),
m AS (SELECT model_name, count(*) AS n, sum(is_fraud) AS p FROM scored GROUP BY model_name),
x AS (
  SELECT s.model_name, t.threshold,
         count(*) FILTER (WHERE s.score >= t.threshold AND s.is_fraud = 1) AS tp,
         count(*) FILTER (WHERE s.score >= t.threshold AND s.is_fraud = 0) AS fp
  FROM scored s CROSS JOIN t GROUP BY ALL
)
SELECT model_name, threshold,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN p = 0 THEN 0 ELSE tp / p END AS recall,
       CASE WHEN tp + fp + p = 0 THEN 0 ELSE 2 * tp / (tp + fp + p) END AS f1,
       tp + fp AS flagged_claims, tp AS true_positives, fp AS false_positives,
       (tp + fp) / n AS flag_rate
FROM x JOIN m USING (model_name)"""

RISK_BANDS_SQL = """
SELECT DISTINCT claim_id, model_name, round_even(score, 6) AS fraud_probability,
       CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS fraud_prediction,
       CASE WHEN score >= 0 AND score <= 0.2 THEN 'low' WHEN score > 0.2 AND score <= 0.5 THEN 'medium'
            WHEN score > 0.5 AND score <= 0.8 THEN 'high' WHEN score > 0.8 AND score <= 1 THEN 'critical' END
         AS risk_category
FROM model_scores WHERE score IS NOT NULL"""

TOP_RISK_CLAIMS_SQL = """
WITH s AS (SELECT DISTINCT claim_id, model_name, score FROM model_scores WHERE score IS NOT NULL)
SELECT model_name,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY round_even(score, 6) DESC, claim_id) AS INTEGER) AS rank,
       claim_id, round_even(score, 6) AS fraud_probability,
       CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS fraud_prediction,
       CASE WHEN score >= 0 AND score <= 0.2 THEN 'low' WHEN score > 0.2 AND score <= 0.5 THEN 'medium'
            WHEN score > 0.5 AND score <= 0.8 THEN 'high' WHEN score > 0.8 AND score <= 1 THEN 'critical' END
         AS risk_category
FROM s QUALIFY rank <= 100"""

SCORING_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT claim_id, model_name, score, round_even(score, 6) AS p FROM model_scores
           WHERE score IS NOT NULL),
b AS (SELECT *, CASE WHEN score >= 0 AND score <= 0.2 THEN 'low' WHEN score > 0.2 AND score <= 0.5 THEN 'medium'
            WHEN score > 0.5 AND score <= 0.8 THEN 'high' WHEN score > 0.8 AND score <= 1 THEN 'critical' END AS band
      FROM s)
SELECT model_name, count(*) AS total_claims, count(*) FILTER (WHERE score >= 0.5) AS flagged_claims,
       count(*) FILTER (WHERE score >= 0.5) / count(*) AS flag_rate,
       avg(p) AS mean_probability, quantile_cont(p, 0.5) AS median_probability, max(p) AS max_probability,
       count(*) FILTER (WHERE band = 'low') AS low_count, count(*) FILTER (WHERE band = 'medium') AS medium_count,
       count(*) FILTER (WHERE band = 'high') AS high_count, count(*) FILTER (WHERE band = 'critical') AS critical_count,
       count(*) FILTER (WHERE band = 'low') / count(*) AS low_share,
       count(*) FILTER (WHERE band = 'medium') / count(*) AS medium_share,
       count(*) FILTER (WHERE band = 'high') / count(*) AS high_share,
       count(*) FILTER (WHERE band = 'critical') / count(*) AS critical_share
FROM b GROUP BY model_name"""

PROVIDER_RISK_RANKING_SQL = CURRENT_CLAIMS_CTE + """,
s AS (SELECT DISTINCT claim_id, model_name, score FROM model_scores
      WHERE score IS NOT NULL AND model_name = 'stack'),
j AS (SELECT c.provider_id, s.score FROM s JOIN current_claims c USING (claim_id) WHERE c.provider_id IS NOT NULL),
p AS (SELECT provider_id, count(*) AS scored_claims, avg(score) AS mean_score,
             count(*) FILTER (WHERE score >= 0.5) AS flagged_claims,
             count(*) FILTER (WHERE score > 0.8) AS critical_claims FROM j GROUP BY provider_id)
SELECT provider_id, scored_claims, mean_score, flagged_claims, flagged_claims / scored_claims AS flagged_share,
       critical_claims, CAST(row_number() OVER (ORDER BY mean_score DESC, provider_id) AS INTEGER) AS rank
FROM p"""


def _markdown_table(rows: list, columns: list[str]) -> str:
    def fmt(v):
        return "" if v is None else (f"{v:.4f}" if isinstance(v, float) else str(v))
    head = "| " + " | ".join(columns) + " |\n|" + "---|" * len(columns) + "\n"
    return head + "".join("| " + " | ".join(fmt(r[c]) for c in columns) + " |\n" for r in rows)


def evaluation_report(spark: SparkSession, data_dir: str, model: str = "stack",
                      output_dir: str | None = None, threshold: float = 0.5) -> DataFrame:
    """Metrics, per-class report and threshold sweep of one model, written as two CSV tables and a
    Markdown report under ``output_dir`` (replacing earlier outputs); returns the metrics row."""
    from riskframe.session import scratch_path
    out = output_dir or scratch_path(spark, "evaluation_report", model)
    scored = scored_with_labels(spark, data_dir).where(F.col("model_name") == model).cache()
    m = metrics.classification_metrics(scored, ["model_name"], threshold)
    rep = metrics.classification_report(scored, ["model_name"], threshold)
    thr = metrics.threshold_analysis(scored, ["model_name"])
    m.write.mode("overwrite").option("header", True).csv(f"{out}/metrics.csv")
    thr.write.mode("overwrite").option("header", True).csv(f"{out}/threshold_analysis.csv")
    m_rows, r_rows, t_rows = m.collect(), rep.collect(), thr.orderBy("threshold").collect()
    text = f"# Evaluation report: {model}\n\n## Metrics\n\n"
    text += _markdown_table(m_rows, [c for c in m.columns if c != "model_name"])
    text += "\n## Classification report\n\n" + _markdown_table(r_rows, ["label", "precision", "recall", "f1_score", "support"])
    text += "\n## Threshold analysis\n\n" + _markdown_table(t_rows, [c for c in thr.columns if c != "model_name"])
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(f"{out}/evaluation_report.md")
    scored.unpersist()
    return spark.read.option("header", True).schema(m.schema).csv(f"{out}/metrics.csv")


EVALUATION_REPORT_SQL = "SELECT * FROM (" + CLASSIFICATION_METRICS_SQL + ") WHERE model_name = 'stack'"


def fold_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample std of the fold ROC / PR areas and F1 per model."""
    return fold_summary(fold_metrics(spark, data_dir))
