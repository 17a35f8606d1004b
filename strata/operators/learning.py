"""Supervised models with Spark MLlib: subscription status classification and churn risk.

Features are built with DataFrame aggregations keyed by user or subscription id; models are MLlib
pipelines (string indexing, one-hot encoding, multinomial or binary logistic regression), so
training and scoring are distributed and no rows are collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import platform_key
from strata.operators.dedup import latest_by_key

STATUSES = ["Active", "Idle", "Pending", "Blocked", "Cancelled"]
TERM_FEATURES = ["plan", "payment_term", "payment_method", "subscription_term"]
DAY_MS = 86_400_000


def _status_index(col: F.Column) -> F.Column:
    """Class index of a status (case and outer spaces ignored); null for anything else."""
    key = F.lower(F.trim(col))
    out = F.lit(None).cast("double")
    for i, s in enumerate(STATUSES):
        out = F.when(key == s.lower(), F.lit(float(i))).otherwise(out)
    return out


OTHER_PLATFORM = "_other"


def platform_counts(devices: DataFrame, platforms: list[str], prefix: str = "dev_") -> DataFrame:
    """Per user, device rows per normalised platform: one column per listed platform and one for
    every other platform together (so no row is left out)."""
    listed = F.array(*[F.lit(p) for p in platforms]) if platforms else F.array().cast("array<string>")
    key = platform_key("platform")
    keyed = devices.where(F.col("user_id").isNotNull()).select(
        "user_id",
        F.when(F.array_contains(listed, key), key).otherwise(F.lit(OTHER_PLATFORM)).alias("_p"),
    )
    values = platforms + [OTHER_PLATFORM]
    wide = keyed.groupBy("user_id").pivot("_p", values).agg(F.count(F.lit(1)))
    return wide.select(
        "user_id",
        *[F.coalesce(F.col(f"`{p}`"), F.lit(0)).alias(f"{prefix}{i}") for i, p in enumerate(values)],
    )


def known_platforms(devices: DataFrame) -> list[str]:
    """All normalised platforms, the most reported first: one feature column each."""
    rows = (
        devices.select(platform_key("platform").alias("p"))
        .where(F.col("p").isNotNull())
        .groupBy("p")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("p"))
        .collect()
    )
    return [r["p"] for r in rows]


def _categorical_stages(columns: list[str]) -> tuple[list, list[str]]:
    stages, outputs = [], []
    for c in columns:
        idx, vec = f"_{c}_idx", f"_{c}_vec"
        stages.append(StringIndexer(inputCol=c, outputCol=idx, handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=idx, outputCol=vec, handleInvalid="keep"))
        outputs.append(vec)
    return stages, outputs


def status_examples(subscriptions: DataFrame, devices: DataFrame) -> DataFrame:
    """Latest record per subscription id with a known status, plus the owner's platform counts."""
    keep = ["id", "dt_current_timestamp", "landed_at", "landing_file", "user_id", "status",
            *TERM_FEATURES]
    latest = latest_by_key(
        subscriptions.select(*keep), "id", ["dt_current_timestamp", "landed_at", "landing_file"], keep
    )
    labelled = latest.withColumn("label", _status_index(F.col("status"))).where(
        F.col("label").isNotNull()
    )
    platforms = known_platforms(devices)
    counts = platform_counts(devices, platforms)
    joined = labelled.join(counts, "user_id", "left")
    dev_cols = [f"dev_{i}" for i in range(len(platforms) + 1)]
    return joined.select(
        "id",
        "label",
        *TERM_FEATURES,
        *[F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(c) for c in dev_cols],
    )


def fit_status_model(train: DataFrame, reg: float = 0.01):
    """Multinomial logistic regression over one-hot terms and log device counts per platform."""
    stages, vecs = _categorical_stages(TERM_FEATURES)
    numeric = [c for c in train.columns if c.startswith("dev_")]
    assembler = VectorAssembler(inputCols=vecs + numeric, outputCol="features")
    lr = LogisticRegression(
        family="multinomial", regParam=reg, elasticNetParam=0.0, maxIter=200, labelCol="label"
    )
    return Pipeline(stages=stages + [assembler, lr]).fit(train)


def status_probabilities(model, examples: DataFrame) -> DataFrame:
    """Per id, a probability per status (summing to one) and the most probable status."""
    scored = model.transform(examples).withColumn("_p", vector_to_array("probability"))
    n = len(STATUSES)
    probs = [F.coalesce(F.col("_p")[i], F.lit(0.0)) for i in range(n)]
    names = [f"p_{s.lower()}" for s in STATUSES]
    best = F.array_position(F.col("_pr"), F.array_max(F.col("_pr"))) - 1
    return (
        scored.select("id", F.array(*probs).alias("_pr"))
        .select(
            "id",
            *[F.col("_pr")[i].alias(names[i]) for i in range(n)],
            F.element_at(F.array(*[F.lit(s) for s in STATUSES]), (best + 1).cast("int")).alias(
                "predicted_status"
            ),
        )
    )


def log_loss(scored: DataFrame, examples: DataFrame) -> DataFrame:
    """Mean log-loss of the true status under the predicted probabilities (one row)."""
    names = [f"p_{s.lower()}" for s in STATUSES]
    truth = examples.select("id", "label")
    p_true = F.element_at(F.array(*[F.col(n) for n in names]), (F.col("label") + 1).cast("int"))
    return scored.join(truth, "id").agg(
        F.avg(-F.log(F.greatest(p_true, F.lit(1e-15)))).alias("log_loss")
    )


# Churn risk -------------------------------------------------------------------------------------

def _snapshot(subscriptions: DataFrame, devices: DataFrame, as_of_ms: int, window_ms: int) -> DataFrame:
    """Per subscription not cancelled by ``as_of_ms``: its state and history, and owner activity."""
    subs = subscriptions.where(
        F.col("id").isNotNull()
        & F.col("user_id").isNotNull()
        & (F.col("dt_current_timestamp") <= as_of_ms)
    )
    history = subs.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct(F.lower(F.trim("status"))).alias("statuses"),
        F.min("dt_current_timestamp").alias("_first"),
        F.max("dt_current_timestamp").alias("_last"),
    )
    keep = ["id", "dt_current_timestamp", "landed_at", "landing_file", "user_id", "status",
            *TERM_FEATURES]
    state = latest_by_key(
        subs.select(*keep), "id", ["dt_current_timestamp", "landed_at", "landing_file"], keep
    ).where(F.coalesce(F.lower(F.trim("status")) != "cancelled", F.lit(True)))
    recent = (
        devices.where(
            F.col("user_id").isNotNull()
            & (F.col("dt_current_timestamp") <= as_of_ms)
            & (F.col("dt_current_timestamp") > as_of_ms - window_ms)
        )
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("device_rows_recent"),
            F.countDistinct(platform_key("platform")).alias("platforms_recent"),
        )
    )
    return (
        state.join(history, "id")
        .join(recent, "user_id", "left")
        .select(
            "id",
            "user_id",
            "status",
            *TERM_FEATURES,
            F.log1p(F.col("records").cast("double")).alias("n_records"),
            F.col("statuses").cast("double").alias("n_statuses"),
            ((F.lit(as_of_ms) - F.col("_first")) / DAY_MS).alias("age_days"),
            ((F.lit(as_of_ms) - F.col("_last")) / DAY_MS).alias("idle_days"),
            F.log1p(F.coalesce("device_rows_recent", F.lit(0)).cast("double")).alias("n_devices"),
            F.coalesce("platforms_recent", F.lit(0)).cast("double").alias("n_platforms"),
            F.coalesce("device_rows_recent", F.lit(0)).alias("device_rows_recent"),
        )
    )


def churn_training_set(subscriptions: DataFrame, devices: DataFrame, as_of_ms: int,
                       horizon_ms: int, window_ms: int) -> DataFrame:
    """Snapshot at ``as_of_ms`` labelled 1 when the subscription is cancelled within the horizon."""
    snap = _snapshot(subscriptions, devices, as_of_ms, window_ms)
    cancelled = (
        subscriptions.where(
            (F.col("dt_current_timestamp") > as_of_ms)
            & (F.col("dt_current_timestamp") <= as_of_ms + horizon_ms)
            & (F.lower(F.trim("status")) == "cancelled")
        )
        .select("id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    return snap.join(cancelled, "id", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


CHURN_NUMERIC = ["n_records", "n_statuses", "age_days", "idle_days", "n_devices", "n_platforms"]


def fit_churn_model(train: DataFrame, reg: float = 0.01):
    stages, vecs = _categorical_stages(["status", *TERM_FEATURES])
    assembler = VectorAssembler(inputCols=vecs + CHURN_NUMERIC, outputCol="features")
    lr = LogisticRegression(family="binomial", regParam=reg, maxIter=200, labelCol="label")
    return Pipeline(stages=stages + [assembler, lr]).fit(train)


def churn_scores(
    subscriptions: DataFrame,
    devices: DataFrame,
    *,
    horizon_days: int = 30,
    window_days: int = 30,
) -> DataFrame:
    """Per subscriber, the probability that some live subscription is cancelled within the horizon.

    The model learns from the snapshot one horizon before the latest event time (whose outcome is
    known) and scores the snapshot at the latest event time.  A subscriber's risk combines the
    subscription probabilities as 1 - prod(1 - p).
    """
    horizon, window = horizon_days * DAY_MS, window_days * DAY_MS
    latest = subscriptions.agg(F.max("dt_current_timestamp")).first()[0]
    train = churn_training_set(subscriptions, devices, latest - horizon, horizon, window)
    model = fit_churn_model(train)
    now = _snapshot(subscriptions, devices, latest, window)
    scored = model.transform(now).withColumn("_p", vector_to_array("probability")[1])
    return scored.groupBy("user_id").agg(
        (1 - F.exp(F.sum(F.log1p(-F.least(F.col("_p"), F.lit(1 - 1e-12)))))).alias("risk_score"),
        F.count(F.lit(1)).alias("live_subscriptions"),
        F.max("device_rows_recent").alias("device_rows_30d"),
        F.timestamp_millis(F.lit(latest)).alias("as_of"),
    )
