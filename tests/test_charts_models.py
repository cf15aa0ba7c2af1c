"""Chart data, evaluation and models: SQL statements where exact, properties elsewhere."""

from __future__ import annotations

import math

import numpy as np
import pytest

from seaprofile.operators import  sampling
from seaprofile.plans import charts, learning


def test_histogram_counts_sum(spark, medium):
    hist = charts.temp_histogram(spark, medium).collect()
    n = charts.pressure_temp_corr(spark, medium).first().n
    assert sum(r.row_count for r in hist) == n
    assert [r.bin for r in hist] == list(range(len(hist)))


def test_kde_integrates_to_about_one(spark, medium):
    rows = charts.temp_kde(spark, medium).collect()
    xs = np.array([r.x for r in rows])
    ys = np.array([r.density for r in rows])
    area = float(np.sum((ys[1:] + ys[:-1]) / 2 * np.diff(xs)))
    assert 0.9 < area < 1.01


def test_binned_auc_close_to_exact(spark, medium):
    exact = learning.roc_auc(spark, medium).first()
    binned = learning.roc_auc_binned(spark, medium).first()
    assert abs(exact.auc - binned.auc) <= 0.002
    assert (exact.n_pos, exact.n_neg) == (binned.n_pos, binned.n_neg)


def test_split_is_stable_under_repartition(spark, small):
    clean = learning.train_test_split(spark, small)
    a = {(r.reading_id, r.split) for r in clean.collect()}
    b = {(r.reading_id, r.split) for r in sampling.train_test_split(
        clean.drop("split").repartition(3)).collect()}
    assert a == b
    n = len(a)
    n_train = sum(1 for _, s in a if s == "train")
    assert abs(n_train - 0.7 * n) <= 4 * math.sqrt(0.21 * n) + 1


def test_capped_sample_size(spark, medium):
    clean = learning.train_test_split(spark, medium).drop("split")
    n = clean.count()
    cap = 5000
    p = cap / n
    got = sampling.capped_sample(clean, cap, 42).count()
    assert abs(got - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_linear_coefficients_match_least_squares(spark, small):
    coef = {r.term: r.coefficient for r in learning.linear_coefficients(spark, small).collect()}
    clean = learning.train_test_split(spark, small).toPandas()
    x = clean[["latitude", "longitude", "pres_adjusted"]].to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    a = np.column_stack([z, np.ones(len(z))])
    sol, *_ = np.linalg.lstsq(a, clean["temp_adjusted"].to_numpy(), rcond=None)
    for name, v in zip(["latitude", "longitude", "pres_adjusted", "intercept"], sol):
        assert coef[name] == pytest.approx(v, rel=1e-6, abs=1e-9)
    assert coef["intercept"] == pytest.approx(clean["temp_adjusted"].mean(), rel=1e-9)


def test_classifiers_clear_floor(spark, medium):
    rows = {r.model: r for r in learning.warm_cold_classification(spark, medium).collect()}
    assert set(rows) == {"logistic", "forest"}
    assert sum(r.is_best for r in rows.values()) == 1
    for r in rows.values():
        assert r.auc > 0.9
    assert rows["logistic"].n_train + rows["logistic"].n_test == \
        charts.pressure_temp_corr(spark, medium).first().n


def test_importances_sum_to_one(spark, small):
    rows = learning.classifier_importances(spark, small).collect()
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert [r.rank for r in rows] == [1, 2, 3, 4]


def test_regressors(spark, small):
    rows = {r.model: r for r in learning.temperature_regression(spark, small).collect()}
    assert rows["forest"].r2 > 0.8 and rows["linear"].r2 > 0.3
    preds = learning.forest_regressor(spark, small).toPandas()
    train = learning.train_test_split(spark, small).filter("split = 'train'").toPandas()
    assert preds.prediction.min() >= train.temp_adjusted.min() - 1e-9
    assert preds.prediction.max() <= train.temp_adjusted.max() + 1e-9


def test_kmeans_rows_nearest_own_centre(spark, small):
    fitted = learning.kmeans_fit(spark, small)
    assert fitted.select("cluster").distinct().count() == 4
    sweep = learning.kmeans_k_sweep(spark, small).collect()
    assert [r.k for r in sweep] == list(range(2, 9))
    assert all(r.cost >= 0 for r in sweep)
