"""Data profiles of a claims table, each returned as a small DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.quantiles import exact_quantiles
from riskframe.sources.tables import NUMERIC_COLUMNS

PROFILE_COLUMNS = NUMERIC_COLUMNS + ["is_fraud"]
CATEGORY_DIMENSIONS = ["specialty", "state", "claim_type", "place_of_service"]
WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _long(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (), name: str = "column_name") -> DataFrame:
    cols = [c for c in columns if c in df.columns]
    return (df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot(list(ids), cols, name, "_value"))


def describe_columns(claims: DataFrame, columns: Sequence[str] = tuple(PROFILE_COLUMNS)) -> DataFrame:
    """count, mean, std, min, quartiles and max of each numeric column over its non-null values."""
    long = _long(claims, columns)
    base = long.groupBy("column_name").agg(
        F.count("_value").alias("count"), F.avg("_value").alias("mean"),
        F.stddev_samp("_value").alias("std"), F.min("_value").alias("min"), F.max("_value").alias("max"))
    q = exact_quantiles(long, ["column_name"], "_value", {"q25": 0.25, "median": 0.5, "q75": 0.75}, few_groups=True)
    return base.join(q, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "median", "q75", "max")


def class_distribution(claims: DataFrame, label: str = "is_fraud") -> DataFrame:
    lab = claims.where(F.col(label).isNotNull())
    counts = lab.groupBy(label).agg(F.count(F.lit(1)).alias("claims"))
    total = F.sum("claims").over(Window.partitionBy())
    return counts.select(F.col(label).cast("int").alias(label), "claims", (F.col("claims") / total).alias("share"))


def amount_by_class(claims: DataFrame, column: str = "claim_amount", label: str = "is_fraud") -> DataFrame:
    lab = claims.where(F.col(label).isNotNull())
    base = lab.groupBy(label).agg(F.avg(column).alias("mean"), F.stddev_samp(column).alias("std"),
                                  F.min(column).cast("double").alias("min"), F.max(column).cast("double").alias("max"))
    med = exact_quantiles(lab, [label], column, {"median": 0.5}, few_groups=True)
    return base.join(med, label, "left").select(F.col(label).cast("int").alias(label), "mean", "median", "std", "min", "max")


def amount_histogram(claims: DataFrame, column: str = "claim_amount", label: str = "is_fraud",
                     bins: int = 50) -> DataFrame:
    """Density histograms of the amount and of ln(1 + max(amount, 0)) per class."""
    lab = claims.where(F.col(label).isNotNull())
    amt = F.col(column).cast("double")
    measures = lab.select(F.col(label).cast("int").alias(label), amt.alias("amount"),
                          F.log1p(F.when(amt < 0, 0.0).otherwise(amt)).alias("log_amount"))
    long = measures.unpivot([label], ["amount", "log_amount"], "measure", "_v").where(F.col("_v").isNotNull())
    rng = long.groupBy("measure", label).agg(F.min("_v").alias("_mn"), F.max("_v").alias("_mx"),
                                             F.count(F.lit(1)).alias("_rows"))
    rng = rng.select("measure", label, "_rows",
                     F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
                     F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"))
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)

    def edge(k):
        return F.col("_lo") + k * F.col("_w")

    k0 = F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int")
    k1 = F.when(F.col("_v") >= edge(k0 + 1), k0 + 1).when(F.col("_v") < edge(k0), k0 - 1).otherwise(k0)
    placed = (long.join(F.broadcast(rng), ["measure", label], "inner")
              .withColumn("bin", (F.greatest(F.least(k1, F.lit(bins - 1)), F.lit(0)) + 1).cast("int")))
    counts = placed.groupBy("measure", label, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.crossJoin(F.broadcast(claims.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))))
    out = grid.join(counts, ["measure", label, "bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    return out.select("measure", label, "bin",
                      (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_start"),
                      (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_end"),
                      "count", (F.col("count") / (F.col("_rows") * F.col("_w"))).alias("density"))


def box_stats(claims: DataFrame, measures: Sequence[str] = ("claim_amount", "service_days"),
              label: str = "is_fraud") -> DataFrame:
    lab = claims.where(F.col(label).isNotNull()).withColumn(label, F.col(label).cast("int"))
    long = _long(lab, measures, [label], "measure").where(F.col("_value").isNotNull())
    q = exact_quantiles(long, ["measure", label], "_value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, few_groups=True)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    # One row per (measure, class): a table bounded by measures x classes, safe to broadcast.
    j = long.join(F.broadcast(q), ["measure", label], "inner")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = j.groupBy("measure", label).agg(
        F.min(F.when(F.col("_value") >= lo_fence, F.col("_value"))).alias("lower_whisker"),
        F.max(F.when(F.col("_value") <= hi_fence, F.col("_value"))).alias("upper_whisker"))
    j2 = j.join(F.broadcast(whiskers), ["measure", label], "inner")
    outliers = j2.groupBy("measure", label).agg(F.count_if(
        (F.col("_value") < F.col("lower_whisker")) | (F.col("_value") > F.col("upper_whisker"))).alias("outliers"))
    return (q.join(whiskers, ["measure", label]).join(outliers, ["measure", label])
            .select("measure", label, "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"))


def _pair_corr(a: str, b: str):
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    xa = F.when(both, F.col(a).cast("double"))
    xb = F.when(both, F.col(b).cast("double"))
    return F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb))


def correlation_matrix(claims: DataFrame, columns: Sequence[str] = tuple(PROFILE_COLUMNS)) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both are present."""
    cols = [c for c in columns if c in claims.columns]
    n, steps = len(cols), len(cols) // 2 + 1
    # Each claim gives one row per column, which has that column and the next half of them in a circle:
    # every pair once, with few aggregates side by side.
    ring = claims.select(F.stack(F.lit(n), *[x for i in range(n) for x in (
        F.lit(i), *[F.col(cols[(i + k) % n]).cast("double") for k in range(steps)])]).alias("i", *[f"v{k}" for k in range(steps)]))
    found = ring.groupBy("i").agg(*[_pair_corr("v0", f"v{k}").alias(f"r{k}") for k in range(steps)])
    names = F.array(*[F.lit(c) for c in cols])
    every = claims.sparkSession.range(n).select(F.col("id").cast("int").alias("i"))  # a table without claims has all pairs too
    pairs = every.join(found, "i", "left").select("i", F.posexplode(F.array(*[f"r{k}" for k in range(steps)])).alias("k", "correlation")).select(
        F.col("i").alias("a"), ((F.col("i") + F.col("k")) % n).alias("b"), "correlation")
    if n % 2 == 0:  # opposite columns meet from both sides
        pairs = pairs.where((F.col("a") < F.col("b")) | (F.abs(F.col("a") - F.col("b")) != n // 2))
    both = F.when(F.col("a") == F.col("b"), F.array(F.struct("a", "b"))).otherwise(
        F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return pairs.select(F.explode(both).alias("p"), "correlation").select(
        names[F.col("p.a")].alias("column_a"), names[F.col("p.b")].alias("column_b"), "correlation")


def top_label_correlations(claims: DataFrame, label: str = "is_fraud", k: int = 10,
                           columns: Sequence[str] = tuple(NUMERIC_COLUMNS)) -> DataFrame:
    cols = [c for c in columns if c in claims.columns and c != label]
    one = claims.agg(*[_pair_corr(c, label).alias(c) for c in cols])
    long = one.unpivot([], cols, "column_name", "correlation").where(F.col("correlation").isNotNull())
    w = Window.orderBy(F.abs("correlation").desc(), F.col("column_name").asc())
    return (long.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("rank", "column_name", "correlation"))


def fraud_rate_by_category(claims: DataFrame, dimensions: Sequence[str] = tuple(CATEGORY_DIMENSIONS),
                           label: str = "is_fraud", top: dict | None = None) -> DataFrame:
    top = {"state": 15} if top is None else top
    dims = [d for d in dimensions if d in claims.columns]
    lab = claims.where(F.col(label).isNotNull())
    long = (lab.select(label, *[F.col(d).cast("string") for d in dims])
            .unpivot([label], dims, "dimension", "value").where(F.col("value").isNotNull()))
    rates = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("claims"),
                                                   F.avg(label).alias("fraud_rate"))
    w = Window.partitionBy("dimension").orderBy(F.col("fraud_rate").desc(), F.col("value").asc())
    ranked = rates.withColumn("rank", F.row_number().over(w).cast("int"))
    keep = F.lit(True)
    for d, k in top.items():
        keep = keep & ~((F.col("dimension") == d) & (F.col("rank") > k))
    return ranked.where(keep).select("dimension", "value", "claims", "fraud_rate", "rank")


def fraud_rate_by_calendar(claims: DataFrame, date: str = "claim_date", label: str = "is_fraud") -> DataFrame:
    lab = claims.where(F.col(label).isNotNull() & F.col(date).isNotNull())
    d = F.col(date).cast("date")
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    wk = (lab.groupBy(F.weekday(d).alias("period")).agg(F.count(F.lit(1)).alias("claims"), F.avg(label).alias("fraud_rate"))
          .select(F.lit("weekday").alias("period_type"), F.col("period").cast("int").alias("period"),
                  F.element_at(names, F.col("period") + 1).alias("name"), "claims", "fraud_rate"))
    mo = (lab.groupBy(F.month(d).alias("period")).agg(F.count(F.lit(1)).alias("claims"), F.avg(label).alias("fraud_rate"))
          .select(F.lit("month").alias("period_type"), F.col("period").cast("int").alias("period"),
                  F.col("period").cast("string").alias("name"), "claims", "fraud_rate"))
    return wk.unionByName(mo)


def provider_profile(claims: DataFrame) -> DataFrame:
    return (claims.where(F.col("provider_id").isNotNull()).groupBy("provider_id").agg(
        F.count("claim_amount").alias("total_claims"), F.avg("claim_amount").alias("mean_amount"),
        F.avg(F.col("is_fraud").cast("double")).alias("fraud_rate"),
        F.count_distinct("patient_id").alias("unique_patients")))


def high_risk_providers(profile: DataFrame, min_rate: float = 0.1) -> DataFrame:
    return profile.where(F.col("fraud_rate") > min_rate)


def missing_value_report(claims: DataFrame) -> DataFrame:
    """Null count and percent (2 decimals, half-up) of every column that has a null."""
    cols = claims.columns
    one = claims.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = one.unpivot(["_n"], cols, "column_name", "null_count").where(F.col("null_count") > 0)
    return long.select("column_name", F.col("null_count").cast("bigint").alias("null_count"),
                       F.round(100.0 * F.col("null_count") / F.col("_n"), 2).alias("percent"))


def explore_claims_report(claims: DataFrame) -> DataFrame:
    """Every profile in one long table: (section, item, metric, value).

    ``item`` names the row within a section (a column, class, bin, dimension value, provider),
    ``metric`` the statistic and ``value`` its number.
    """
    parts = []

    def add(section: str, df: DataFrame, item_cols: Sequence[str], metrics: Sequence[str]):
        item = F.concat_ws("|", *[F.col(c).cast("string") for c in item_cols])
        wide = df.select(item.alias("item"), *[F.col(m).cast("double").alias(m) for m in metrics])
        parts.append(wide.unpivot(["item"], list(metrics), "metric", "value")
                     .select(F.lit(section).alias("section"), "item", "metric", "value"))

    add("describe", describe_columns(claims), ["column_name"],
        ["count", "mean", "std", "min", "q25", "median", "q75", "max"])
    add("class_distribution", class_distribution(claims), ["is_fraud"], ["claims", "share"])
    add("amount_by_class", amount_by_class(claims), ["is_fraud"], ["mean", "median", "std", "min", "max"])
    add("amount_histogram", amount_histogram(claims), ["measure", "is_fraud", "bin"],
        ["bin_start", "bin_end", "count", "density"])
    add("box_stats", box_stats(claims), ["measure", "is_fraud"],
        ["q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"])
    add("correlation", correlation_matrix(claims), ["column_a", "column_b"], ["correlation"])
    add("top_label_correlations", top_label_correlations(claims), ["rank", "column_name"], ["correlation"])
    add("fraud_rate_by_category", fraud_rate_by_category(claims), ["dimension", "value"],
        ["claims", "fraud_rate", "rank"])
    add("fraud_rate_by_calendar", fraud_rate_by_calendar(claims), ["period_type", "period", "name"],
        ["claims", "fraud_rate"])
    profile = provider_profile(claims)
    add("high_risk_providers", high_risk_providers(profile), ["provider_id"],
        ["total_claims", "mean_amount", "fraud_rate", "unique_patients"])
    add("missing_values", missing_value_report(claims), ["column_name"], ["null_count", "percent"])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
