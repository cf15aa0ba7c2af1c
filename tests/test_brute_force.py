"""Queries without a SQL statement, checked against brute-force computations on small tables."""

from __future__ import annotations

import numpy as np
import pytest

from seaprofile.functions import depth_band
from seaprofile.operators import sampling
from seaprofile.plans import charts, learning
from seaprofile.plans.common import clean


def test_band_quantiles_rank_error(spark, medium):
    rows = charts.approx_band_quantiles(spark, medium).collect()
    temps = (clean(spark, medium).select(depth_band("pres_adjusted").alias("b"), "temp_adjusted")
             .toPandas())
    for r in rows:
        t = np.sort(temps.loc[temps.b == r.depth_range, "temp_adjusted"].to_numpy())
        n = len(t)
        assert r.n == n
        assert r.q25 <= r.q50 <= r.q75
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert v in set(t)
            at_most = np.searchsorted(t, v, side="right")
            assert abs(at_most - p * n) <= 0.001 * n + 1


def test_standardized_features(spark, small):
    z = learning.standardize_features(spark, small).toPandas()
    raw = learning.train_test_split(spark, small).toPandas()
    assert len(z) == len(raw)
    for c in ("z_latitude", "z_longitude", "z_pres_adjusted", "z_depth_approx"):
        assert abs(z[c].mean()) < 1e-9
        assert z[c].std(ddof=1) == pytest.approx(1.0, rel=1e-9)
    assert np.allclose(z.z_depth_approx, z.z_pres_adjusted, rtol=1e-9, atol=1e-9)
    by_id = raw.drop_duplicates("reading_id").set_index("reading_id")
    lat = by_id.loc[z.reading_id, "latitude"].to_numpy()
    expected = (lat - raw.latitude.mean()) / raw.latitude.std(ddof=1)
    assert np.allclose(z.z_latitude.to_numpy(), expected, rtol=1e-9, atol=1e-9)


def test_constant_feature_scales_to_zero(spark):
    from seaprofile.operators.features import fit_scaler, standardized_columns

    df = spark.createDataFrame([(i, 5.0, float(i)) for i in range(10)],
                               "reading_id long, a double, b double")
    z = standardized_columns(fit_scaler(df, ("a", "b")), df, ("a", "b")).collect()
    assert {r.z_a for r in z} == {0.0}


def test_scores_of_test_rows_match_classifier(spark, small):
    scored = learning.warm_probability_scoring(spark, small)
    test = learning.logistic_classifier(spark, small)
    joined = test.join(scored.withColumnRenamed("probability", "p2")
                       .withColumnRenamed("prediction", "y2").dropDuplicates(["reading_id"]),
                       "reading_id")
    rows = joined.collect()
    assert len(rows) == test.count()
    for r in rows:
        assert r.probability == pytest.approx(r.p2, rel=1e-9, abs=1e-12)
        assert r.prediction == r.y2
        assert 0.0 <= r.probability <= 1.0


def test_keyed_sample_is_stable(spark, medium):
    rows = clean(spark, medium)
    n = rows.count()
    a = {r.reading_id for r in sampling.capped_sample(rows, 5000, 42, n=n).collect()}
    b = {r.reading_id for r in sampling.capped_sample(rows.repartition(5), 5000, 42, n=n).collect()}
    assert a == b
