"""Model queries: held-out quality of the bot classifier, the reports built on it,
client clusters, and the forecast against a direct least-squares fit."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from logmetrics.operators import bots, cleaning, forecast, metrics
from logmetrics.plans import catalog
from logmetrics.sources import tables


def _auc(y, p):
    order = np.argsort(p, kind="mergesort")
    ranks = np.empty(len(p))
    ranks[order] = np.arange(1, len(p) + 1)
    for v in np.unique(p):
        tie = p == v
        ranks[tie] = ranks[tie].mean()
    pos = y.sum()
    neg = len(y) - pos
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_bot_classifier_held_out_quality(spark, which):
    import conftest

    data_dir = f"{conftest.data_root()}/{which}"
    scores = catalog.bot_classifier(spark, data_dir).toPandas()
    kept_clients = {r[0] for r in cleaning.kept_lines(tables.load(spark, data_dir, "access_lines")).select("client").distinct().collect()}
    assert len(scores) == len(kept_clients) and set(scores.ip_address) == kept_clients
    assert scores.bot_probability.between(0, 1).all()
    assert (scores.predicted_bot == (scores.bot_probability >= 0.5)).all()
    labels = pd.read_parquet(f"{data_dir}/client_labels.parquet").dropna(subset=["is_bot"])
    j = scores.merge(labels, on="ip_address")
    y = j.is_bot.astype(int).to_numpy()
    assert _auc(y, j.bot_probability.to_numpy()) >= 0.80
    assert (j.predicted_bot == j.is_bot.astype(bool)).mean() >= 0.85


def test_stored_bot_model_scores_new_lines(spark, sf001, scratch):
    scores = {r.ip_address: r.bot_probability for r in catalog.bot_classifier(spark, sf001, f"{scratch}/model").collect()}
    day = tables.load(spark, sf001, "access_lines").where(F.col("file").contains("/2024/03/05/"))
    new = bots.score_new_lines(day, f"{scratch}/model").collect()
    assert {r.ip_address for r in new} == {r[0] for r in cleaning.kept_lines(day).select("client").distinct().collect()}
    assert all(0 <= r.bot_probability <= 1 and r.predicted_bot == (r.bot_probability >= 0.5) for r in new)
    # a client's profile of one day differs from that of three months, but tells the same
    same = sum(r.predicted_bot == (scores[r.ip_address] >= 0.5) for r in new)
    assert same >= 0.8 * len(new)


def test_predicted_human_report_has_no_predicted_bot(spark, sf001):
    top = catalog.predicted_human_top_ips_daily(spark, sf001)
    bots_ = catalog.bot_classifier(spark, sf001).where("predicted_bot").select("ip_address")
    assert top.join(bots_, "ip_address").count() == 0
    bad = top.groupBy("date").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n")).where("m != n or n > 5")
    assert bad.count() == 0


def test_clusters_cover_every_client_once(spark, sf001):
    out = catalog.client_traffic_clusters(spark, sf001, k=4)
    assert out.count() == out.select("ip_address").distinct().count()
    assert {r.cluster for r in out.select("cluster").distinct().collect()} <= set(range(4))


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1"])
def test_forecast_equals_a_direct_fit(spark, which):
    import conftest

    archive = tables.load(spark, f"{conftest.data_root()}/{which}", "user_logs_archive")
    got = forecast.device_forecast(archive).toPandas()
    future = pd.date_range("2024-03-01", periods=7)  # the archive's main span ends with February 2024
    daily = metrics.daily_counts(archive, "device").toPandas()
    daily["day"] = pd.to_datetime(daily["date"], errors="coerce")
    days = pd.date_range("2023-12-01", "2024-02-29")
    n = float(len(days))
    for device, g in daily[daily.day.isin(days)].groupby("device"):
        y = g.set_index("day")["value"].reindex(days, fill_value=0).to_numpy(float)

        def x_of(ts, dates):
            dow = np.array([[1.0 if d.dayofweek == k else 0.0 for k in range(6)] for d in dates])
            return np.column_stack([np.ones(len(ts)), ts, dow])

        x = x_of(np.arange(n), days)
        coef = np.linalg.solve(x.T @ x + 1e-3 * np.eye(8), x.T @ y)
        expect = np.clip(x_of(np.arange(n, n + 7), future) @ coef, 0, None)
        mine = got[got.device == device].sort_values("date")
        assert list(mine.date) == [d.date() for d in future]
        assert np.allclose(mine.forecast.to_numpy(), expect, atol=1e-6)
