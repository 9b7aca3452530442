"""Client traffic profiles, a bot classifier trained on reviewed labels, client
clusters, and a per-device traffic forecast, all on Spark ML.

Profiles are one aggregation per client over the kept lines (a partial aggregate, so
a crawler's volume folds map-side). Models train on the profiles, one row per
client, never on requests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmetrics.functions import logline as L
from logmetrics.operators import cleaning

# Words in a user agent that announce an automated client (case-insensitive).
AUTOMATION_WORDS = (
    "bot", "crawl", "spider", "slurp", "python", "curl", "wget", "scan", "probe", "sweep",
    "http-client", "okhttp", "java/", "libwww", "headless",
)


# Relative error of the distinct counts in a profile (a 0.05 error keeps each sketch
# under half a kilobyte). HyperLogLog keeps a fixed-size
# state per client, so a crawler's profile costs no more than anyone else's and the
# lines are not expanded once per distinct count before the shuffle.
DISTINCT_RSD = 0.05


def _share(cond) -> F.Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


PROFILE_FEATURES = (
    "log_requests",
    "active_days",
    "log_requests_per_day",
    "path_diversity",
    "agent_count",
    "share_mobile",
    "share_tablet",
    "share_desktop",
    "share_other_device",
    "share_2xx",
    "share_3xx",
    "share_4xx",
    "share_5xx",
    "share_no_referrer",
    "share_internal_referrer",
    "share_automation_agent",
    "share_not_get",
    "share_static",
    "share_api",
    "share_night",
    "hours_active",
    "share_no_size",
    "share_compatible_agent",
    "share_url_in_agent",
    "share_blank_agent",
    "share_non_browser_agent",
)


def client_profiles(lines: DataFrame) -> DataFrame:
    """One row per client (exact address text) of the kept lines with its traffic
    features: volume, spread over days and hours, devices, statuses, referrers,
    agents and paths."""
    kept = cleaning.kept_lines(lines, hour=True)
    agent = F.lower(F.col("user_agent"))
    automation = F.lit(False)
    for w in AUTOMATION_WORDS:
        automation = automation | agent.contains(w)
    device = L.device_type(F.col("user_agent"))
    path = L.request_path(F.col("request"))
    verb = L.request_verb(F.col("request"))
    status = F.col("status")
    agg = kept.groupBy(F.col("client").alias("ip_address")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("date", DISTINCT_RSD).alias("active_days"),
        F.approx_count_distinct(path, DISTINCT_RSD).alias("paths"),
        F.approx_count_distinct("user_agent", DISTINCT_RSD).alias("agent_count"),
        F.approx_count_distinct("hour", DISTINCT_RSD).alias("hours_active"),
        _share(device == "mobile").alias("share_mobile"),
        _share(device == "tablet").alias("share_tablet"),
        _share(device == "desktop").alias("share_desktop"),
        _share(device == "other").alias("share_other_device"),
        _share(status.startswith("2")).alias("share_2xx"),
        _share(status.startswith("3")).alias("share_3xx"),
        _share(status.startswith("4")).alias("share_4xx"),
        _share(status.startswith("5")).alias("share_5xx"),
        _share(F.col("referrer").isin("-", "")).alias("share_no_referrer"),
        _share(F.col("referrer").startswith(L.SITE_ORIGIN + "/")).alias("share_internal_referrer"),
        _share(automation).alias("share_automation_agent"),
        _share(F.upper(verb) != "GET").alias("share_not_get"),
        _share(path.rlike("\\.(webp|png|jpg|jpeg|gif|css|js|ico|svg)$")).alias("share_static"),
        _share(path.startswith("/api/")).alias("share_api"),
        _share((F.col("hour") < 6)).alias("share_night"),
        _share(~F.col("size").rlike("^[0-9]{1,18}$")).alias("share_no_size"),
        _share(agent.contains("compatible;")).alias("share_compatible_agent"),
        _share(agent.contains("+http")).alias("share_url_in_agent"),
        _share(F.trim(agent).isin("", "-")).alias("share_blank_agent"),
        _share(~agent.startswith("mozilla/")).alias("share_non_browser_agent"),
    )
    derived = {
        "log_requests": F.log1p("requests"),
        "active_days": F.col("active_days").cast("double"),
        "log_requests_per_day": F.log1p(F.col("requests") / F.col("active_days")),
        "path_diversity": F.col("paths") / F.col("requests"),
        "agent_count": F.col("agent_count").cast("double"),
        "hours_active": F.col("hours_active").cast("double"),
    }
    return agg.select("ip_address", "requests", *[derived.get(c, F.col(c)).alias(c) for c in PROFILE_FEATURES])


def _classifier(kind: str = "logistic") -> Pipeline:
    """Feature assembly and a classifier: gradient-boosted trees (``gbt``) or an
    L2-regularised logistic regression on standardized features (``logistic``)."""
    assembler = VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="features")
    if kind == "logistic":
        est = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, maxIter=200)
    else:
        est = GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=3, stepSize=0.1, seed=11)
    return Pipeline(stages=[assembler, est])


def predict_bots(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """``ip_address, bot_probability, predicted_bot`` of each profile by a trained model."""
    p = vector_to_array("probability")[1].cast("double")
    return model.transform(profiles).select("ip_address", p.alias("bot_probability"), (p >= F.lit(0.5)).alias("predicted_bot"))


def score_new_lines(lines: DataFrame, model_path: str) -> DataFrame:
    """Score the clients of newly arrived raw lines by the model stored at ``model_path``."""
    return predict_bots(PipelineModel.load(model_path), client_profiles(lines))


def train_bot_model(profiles: DataFrame, labels: DataFrame, kind: str = "logistic") -> PipelineModel:
    """Fit the classifier on every labelled client (labels with a NULL verdict are
    left out)."""
    return _classifier(kind).fit(_labelled(profiles, labels))


def _labelled(profiles: DataFrame, labels: DataFrame) -> DataFrame:
    lab = labels.where(F.col("is_bot").isNotNull()).select("ip_address", F.col("is_bot").cast("double").alias("label"))
    return profiles.join(lab, "ip_address")


def score_clients(
    profiles: DataFrame,
    labels: DataFrame,
    folds: int = 5,
    model: PipelineModel | None = None,
    kind: str = "logistic",
) -> DataFrame:
    """``ip_address, bot_probability, predicted_bot`` for every profiled client.

    A labelled client is scored by a model trained on the other folds only (folds
    by a hash of the address), so its own label never informs its score; clients
    without a label are scored by ``model`` (or one fitted on all labels). Each fit reads
    ``profiles`` again, so pass a stored table rather than a plan over raw lines.
    """
    labelled = _labelled(profiles, labels).withColumn("fold", F.pmod(F.xxhash64("ip_address"), F.lit(folds)))
    parts = []
    for k in range(folds):
        m = _classifier(kind).fit(labelled.where(F.col("fold") != k))
        parts.append(predict_bots(m, labelled.where(F.col("fold") == k)))
    full = model if model is not None else _classifier(kind).fit(labelled)
    unlabelled = profiles.join(labelled.select("ip_address"), "ip_address", "left_anti")
    parts.append(predict_bots(full, unlabelled))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Scores are ranked within so many equal ranges, and the ranges by their sums.
SCORE_RANGES = 1000


def ranking_quality(scored: DataFrame) -> DataFrame:
    """One row with ``auc`` (the share of pairs of a bot and a human whose scores stand in
    that order, ties counting half; NULL without both) and ``accuracy`` of
    ``is_bot, bot_probability, predicted_bot``."""
    by_score = scored.groupBy("bot_probability").agg(
        F.count_if("is_bot").alias("bots"), F.count_if(~F.col("is_bot")).alias("humans"),
        F.count_if(F.col("is_bot") == F.col("predicted_bot")).alias("right"),
    ).withColumn("range", F.floor(F.col("bot_probability") * SCORE_RANGES))
    below = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = by_score.groupBy("range").agg(F.sum("humans").alias("humans")).select("range", F.coalesce(F.sum("humans").over(below), F.lit(0)).alias("below"))
    within = Window.partitionBy("range").orderBy("bot_probability").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("humans").over(within), F.lit(0))
    won = by_score.withColumn("lower", lower).join(ranges, "range").withColumn("won", F.col("bots") * (F.col("below") + F.col("lower") + F.col("humans") / 2))
    pairs = F.sum("bots") * F.sum("humans")
    return won.agg(
        F.when(pairs > 0, F.sum("won") / pairs).alias("auc"), (F.sum("right") / (F.sum("bots") + F.sum("humans"))).alias("accuracy")
    )


def holdout_by_time(profiles: DataFrame, labels: DataFrame, cutoff: dt.datetime, kind: str = "logistic") -> DataFrame:
    """Train on the labels set before ``cutoff`` and score the clients labelled later:
    ``ip_address, is_bot, bot_probability, predicted_bot``, and on each row the ``auc`` and
    ``accuracy`` over all of them.

    Without both classes to train on, every client gets the share of bots among the training
    labels (one half without any)."""
    known = labels.where("is_bot IS NOT NULL")
    early = known.where(F.col("labeled_at") < F.lit(cutoff))
    late = known.where(F.col("labeled_at") >= F.lit(cutoff)).select("ip_address", "is_bot")
    held_out = profiles.join(late, "ip_address")
    training = _labelled(profiles, early)
    classes = training.agg(F.count_if(F.col("label") == 1).alias("bots"), F.count_if(F.col("label") == 0).alias("humans")).head()
    if classes["bots"] and classes["humans"]:
        scores = predict_bots(_classifier(kind).fit(training), held_out)
    else:
        share = F.lit(1.0 if classes["bots"] else 0.0 if classes["humans"] else 0.5)
        scores = held_out.select("ip_address", share.alias("bot_probability"), (share >= 0.5).alias("predicted_bot"))
    scored = late.join(scores, "ip_address")
    return scored.crossJoin(F.broadcast(ranking_quality(scored)))


def cluster_clients(profiles: DataFrame, k: int = 6, seed: int = 5) -> DataFrame:
    """K-means clusters of standardized traffic profiles: ``ip_address, cluster`` plus
    the profile columns, to tell crawlers, scanners and shoppers apart."""
    assembler = VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed)
    model = Pipeline(stages=[assembler, scaler, km]).fit(profiles)
    return model.transform(profiles).select("ip_address", F.col("cluster").cast("int").alias("cluster"), *PROFILE_FEATURES, "requests")
