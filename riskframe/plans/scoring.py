"""Scoring jobs for inbound claim lines with a saved, trained bundle.

Inbound lines are loaded with the typed intake rules, featurized with the saved imputer, encoder
and feature order, with the claim history saved at training as provider and patient context (a
line's own earlier record is left out of it), and scored by a base learner or the stack.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import scoring
from riskframe.plans.training import FULL_SETTINGS, Bundle, ensure_bundle, path_exists, write_text, _fs
from riskframe.session import materialize, scratch_path
from riskframe.sources import intake
from riskframe.sources.tables import CLAIM_COLUMNS

OUTPUT_COLUMNS = ["batch_id", "line_no", "claim_id", "fraud_probability", "fraud_prediction", "risk_category"]


def _as_claims(typed: DataFrame) -> DataFrame:
    """Typed intake lines in the claims layout, keyed by a unique ``batch#line`` claim key. The
    claim's own id moves to ``_known_as``."""
    key = F.concat_ws("#", F.col("batch_id").cast("string"), F.col("line_no").cast("string"))
    cols = [F.col("claim_id").alias("_known_as")]
    for c in CLAIM_COLUMNS:
        if c == "claim_id":
            cols.append(key.alias("claim_id"))
        elif c in typed.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast({"claim_version": "int", "is_fraud": "int"}.get(c, "string")).alias(c))
    return typed.select(*cols)


def line_vectors(typed: DataFrame, bundle: Bundle) -> DataFrame:
    """Typed intake lines with their model inputs: batch_id, line_no, claim_id, features.

    A line's features come from the history saved with the models and the line itself, so they are
    the same whichever lines are prepared together.
    """
    lines = typed.select("batch_id", "line_no", "claim_id", F.concat_ws("#", "batch_id", "line_no").alias("_key"))
    vec = bundle.featurize(_as_claims(typed), known_as="_known_as").select(F.col("claim_id").alias("_key"), "features")
    return lines.join(vec, "_key").drop("_key")


def predict(vectors: DataFrame, bundle: Bundle, model_name: str = "stack", threshold: float = 0.5) -> DataFrame:
    """Risk outputs of :func:`line_vectors`: one row per (batch_id, line_no)."""
    scored = bundle.score(vectors, model_name)
    p = F.least(F.greatest("fraud_probability", F.lit(0.0)), F.lit(1.0))
    return scoring.add_risk_outputs(scored.withColumn("_p", p).drop("fraud_probability"), "_p", threshold).select(*OUTPUT_COLUMNS)


def score_claim_batch(spark: SparkSession, data_dir: str, model_dir: str | None = None, model_name: str = "stack",
                      threshold: float = 0.5, output_path: str | None = None) -> DataFrame:
    """Score every valid distinct inbound line, write the predictions and return them as written.

    Without ``output_path`` they go to a new folder under the shared checkpoint folder.
    """
    bundle = Bundle(spark, model_dir or ensure_bundle(spark, data_dir, FULL_SETTINGS))
    preds = predict(line_vectors(intake.ingest(intake.read_intake(spark, data_dir)), bundle), bundle, model_name, threshold)
    path = output_path or scratch_path(spark, "scoring", f"batch-{uuid.uuid4().hex}.parquet")
    write_predictions(preds, path)
    return (spark.read.parquet(path) if path.rstrip("/").endswith(".parquet")
            else spark.read.option("header", True).schema(preds.schema).csv(path))


def write_predictions(df: DataFrame, path: str) -> None:
    """Parquet for a ``.parquet`` path, CSV with a header otherwise; an existing output is replaced."""
    if path.rstrip("/").endswith(".parquet"):
        df.write.mode("overwrite").parquet(path)
    else:
        (df.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))


def run_scoring(spark: SparkSession, data_dir: str, output_path: str, model_dir: str,
                model_name: str = "stack", threshold: float = 0.5, top_n: int | None = None) -> DataFrame:
    """Score the inbound lines, write the predictions (and the top ``top_n`` if asked) and return
    the scoring summary."""
    written = score_claim_batch(spark, data_dir, model_dir, model_name, threshold, output_path)
    if top_n:
        top = scoring.top_per_group(written.withColumn("_all", F.lit(1)), ["_all"],
                                    [F.col("fraud_probability").desc(), F.col("batch_id"), F.col("line_no")], top_n)
        write_predictions(top.drop("_all"), output_path.rstrip("/") + "_top")
    return scoring.scoring_summary(written.withColumn("model_name", F.lit(model_name)), ["model_name"],
                                   score="fraud_probability", threshold=threshold)


def _rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    return fs.rename(s, jvm.org.apache.hadoop.fs.Path(dst))


def score_intake_resumable(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           model_dir: str | None = None, model_name: str = "stack",
                           threshold: float = 0.5) -> DataFrame:
    """Score inbound batches one at a time, committing each batch's predictions as a unit.

    A batch is written to a fresh staging folder, then moved into ``predictions/`` by one rename
    (the commit) and recorded under ``committed/``; a rerun skips every committed batch, so a
    stop at any point loses nothing and scores nothing twice. The model inputs of all batches still
    to score are prepared together. Other models or thresholds have an output of their own.
    """
    model_dir = model_dir or ensure_bundle(spark, data_dir, FULL_SETTINGS)
    run = f"{os.path.abspath(data_dir)}|{model_dir}|{model_name}|{threshold}"
    out = output_dir or scratch_path(spark, "scoring", "resumable", hashlib.sha1(run.encode()).hexdigest()[:16])
    bundle = Bundle(spark, model_dir)
    typed = intake.ingest(intake.read_intake(spark, data_dir))
    batches = sorted(r[0] for r in typed.select("batch_id").distinct().collect())
    pending = [b for b in batches if not path_exists(spark, f"{out}/committed/b{b:012d}")]
    vectors = materialize(line_vectors(typed.where(F.col("batch_id").isin(pending)), bundle)) if pending else None
    for b in pending:
        name = f"b{b:012d}"
        final = f"{out}/predictions/{name}"
        if not path_exists(spark, final):
            staging = f"{out}/staging/{name}-{uuid.uuid4().hex}"
            predict(vectors.where(F.col("batch_id") == b), bundle, model_name, threshold).write.parquet(staging)
            fs, p = _fs(spark, f"{out}/predictions")
            fs.mkdirs(p)
            if not _rename(spark, staging, final):
                raise RuntimeError(f"could not commit batch {b}")
        write_text(spark, f"{out}/committed/{name}", "done")
    if not batches:
        return spark.createDataFrame([], typed.select("batch_id", "line_no", "claim_id").schema).select(
            "batch_id", "line_no", "claim_id", F.lit(None).cast("double").alias("fraud_probability"),
            F.lit(None).cast("int").alias("fraud_prediction"), F.lit(None).cast("string").alias("risk_category"))
    return spark.read.parquet(f"{out}/predictions/*").select(*OUTPUT_COLUMNS)
