"""Toxicity scores from a linear classifier over character n-grams.

A document is described by which character n-grams it holds. Each n-gram's feature is scaled by
its naive Bayes log-count ratio between toxic and other training documents, and a logistic
regression weighs the scaled features. N-grams are hashed to a fixed number of slots, and the
regression sees the slots whose ratio stands out most from chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import staged

SLOT_BITS = 20
ORDERS = (3, 4, 5)
BLOCK_CHARS = 1 << 18


def slots(text: str) -> Iterator[np.ndarray]:
    """Slots of the text's character n-grams, block by block. A-Z count as a-z; the text is framed
    by spaces, and any other white space counts as a space, so word starts and ends show."""
    framed = " " + " ".join(text.lower().split()) + " "
    for start in range(0, len(framed), BLOCK_CHARS):
        chars = np.frombuffer(framed[start:start + BLOCK_CHARS + max(ORDERS) - 1].encode("utf-32-le", "surrogatepass"), "<u4")
        rolled = chars * np.uint32(2654435761)
        for n in range(2, max(ORDERS) + 1):
            if len(chars) < n:
                break
            rolled = (rolled[:-1] ^ (rolled[:-1] >> np.uint32(15))) * np.uint32(2246822519) + chars[n - 1:] * np.uint32(3266489917)
            if n in ORDERS:
                yield ((rolled ^ (rolled >> np.uint32(13))) * np.uint32(668265263)) >> np.uint32(32 - SLOT_BITS)


@dataclass
class ToxicityModel:
    """``places``: for each slot the feature's number from 1, or 0. ``weights``: for each feature
    its log-count ratio times its regression weight."""

    places: np.ndarray
    weights: np.ndarray
    intercept: float

    def features(self, text: str) -> np.ndarray:
        """Numbers from 0 of the features that the text holds."""
        held = np.zeros(len(self.weights) + 1, bool)
        for some in slots(text):
            held[self.places[some]] = True
        return np.flatnonzero(held[1:])

    def score(self, text: str) -> float:
        log_odds = self.intercept + self.weights[self.features(text)].sum()
        return float(np.exp(-np.logaddexp(0.0, -log_odds)))


def slot_counts(labelled: DataFrame) -> DataFrame:
    """For each slot the toxic and the other documents (``label``, ``text``) that hold it."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((2, 1 << SLOT_BITS), np.int64)
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"]):
                held[label][np.unique(np.concatenate([np.zeros(0, np.uint32), *slots(text)]))] += 1
        some = np.flatnonzero(held.sum(0))
        yield pd.DataFrame({"slot": some, "other": held[0, some], "toxic": held[1, some]})

    return (labelled.select("label", "text").mapInPandas(count, "slot int, other long, toxic long")
            .groupBy("slot").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")))


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", max_documents: int = 20_000, features: int = 4_096,
          penalty: float = 1e-4, seed: int = 42) -> ToxicityModel:
    """Fit on at most about ``max_documents`` labelled documents, picked by a hash of their id.

    Rows with a null id, label or text teach nothing. Without documents of both labels there is nothing
    to tell apart, and the model scores every text 0.
    """
    spark = documents.sparkSession
    labels = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna().distinct()
    share = min(1.0, max_documents / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = staged(documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna()
                  .join(F.broadcast(picked), "id").select("label", "text")
                  .repartition(max(1, spark.sparkContext.defaultParallelism)), "toxicity-sample")
    n = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if not n.get(0) or not n.get(1):
        return ToxicityModel(np.zeros(1 << SLOT_BITS, np.int32), np.zeros(0), float("-inf"))
    other, toxic = (F.col(c) + 1.0 for c in ("other", "toxic"))
    ratio = F.log(toxic / (n[1] + 2)) - F.log(other / (n[0] + 2))
    chosen = (slot_counts(rows).withColumn("ratio", ratio)
              .orderBy(F.desc(F.abs("ratio") / F.sqrt(1 / toxic + 1 / other)), "slot").limit(features)
              .select("slot", "ratio").toPandas())
    places = np.zeros(1 << SLOT_BITS, np.int32)
    places[chosen["slot"]] = np.arange(1, len(chosen) + 1)
    scale = chosen["ratio"].to_numpy()
    unfitted = spark.sparkContext.broadcast(ToxicityModel(places, scale, 0.0))

    @F.udf(VectorUDT())
    def scaled(text: str):
        held = unfitted.value.features(text)
        return Vectors.sparse(len(unfitted.value.weights), held, unfitted.value.weights[held])

    points = staged(rows.select("label", scaled("text").alias("features")), "toxicity-points")
    fitted = LogisticRegression(regParam=penalty, standardization=False, maxIter=60).fit(points)
    return ToxicityModel(places, scale * fitted.coefficients.toArray(), float(fitted.intercept))


def toxicity_score(text: Column, model: ToxicityModel, spark) -> Column:
    """Score from 0 to 1 of a whole text; a null counts as empty."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([sent.value.score(t) for t in texts], dtype="float64")

    return score(F.coalesce(text, F.lit("")))
