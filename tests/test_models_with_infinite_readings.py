"""Model jobs on readings of which some are infinite, and the tuning and mapping jobs."""

from __future__ import annotations

import pytest
from conftest import tables_dir
from pyspark.sql import functions as F
from seaprofile.plans import learning
from seaprofile.plans.common import clean
from seaprofile.sources.workspace import run_dir


@pytest.fixture(scope="module")
def infinite(spark):
    """The small tables with 20 more readings whose pressure or latitude is made infinite for the test."""
    folder = run_dir(spark, "test-infinite")
    rows = spark.read.parquet(f"{tables_dir('sf0.001')}/float_readings.parquet")
    good = rows.filter("pres_adjusted_qc = '1' AND temp_adjusted_qc = '1' AND temp_adjusted != 'NaN'").limit(20)
    odd = (good.withColumn("reading_id", F.col("reading_id") + 10**12)
           .withColumn("pres_adjusted", F.lit("Infinity"))
           .withColumn("latitude", F.when(F.col("reading_id") % 2 == 0, "-Infinity").otherwise(F.col("latitude"))))
    rows.union(odd).write.parquet(f"{folder}/float_readings.parquet")
    return folder


@pytest.mark.parametrize("job", [
    learning.logistic_classifier, learning.forest_classifier, learning.warm_probability_scoring,
    learning.linear_regressor, learning.forest_regressor], ids=lambda job: job.__name__)
def test_infinite_rows_get_no_prediction(spark, infinite, job):
    rows = job(spark, infinite).collect()
    odd = [r for r in rows if r.reading_id >= 10**12]
    assert odd and all(r.prediction is None for r in odd)
    assert all(r.prediction is not None and abs(r.prediction) < 1e3 for r in rows if r.reading_id < 10**12)


def test_fits_leave_infinite_rows_out(spark, infinite, small):
    for job in (learning.linear_coefficients, learning.classifier_importances, learning.regressor_importances):
        usual, found = (job(spark, folder).toPandas() for folder in (small, infinite))
        assert found.iloc[:, -1].tolist() == pytest.approx(usual.iloc[:, -1].tolist(), rel=0.1)
    metrics = learning.warm_cold_classification(spark, infinite).collect()
    assert all(0.5 < r.auc < 1 and r.n_train + r.n_test == clean(spark, infinite).count() for r in metrics)
    scaled = learning.standardize_features(spark, infinite).filter("reading_id < 1000000000000")
    assert scaled.agg(F.avg("z_longitude")).first()[0] == pytest.approx(0, abs=0.05)


def test_both_forests_of_one_task_are_the_same(spark, small):
    metrics = {r.model: r.rmse for r in learning.temperature_regression(spark, small).collect()}
    errors = learning.forest_regressor(spark, small).agg(
        F.sqrt(F.avg(F.pow(F.col("temp_adjusted") - F.col("prediction"), 2)))).first()[0]
    assert errors == pytest.approx(metrics["forest"])


def test_the_map_covers_every_cell_between_the_outermost(spark, small):
    found = learning.predicted_temperature_map(spark, small).toPandas()
    rows = clean(spark, small).toPandas()
    lon, lat = rows.longitude // 1, rows.latitude // 1
    cells = (lon.max() - lon.min() + 1) * (lat.max() - lat.min() + 1)
    assert len(found) == 4 * cells == len(found.drop_duplicates(["depth_range", "lon_bin", "lat_bin"]))
    assert found.row_count.sum() == len(rows)
    assert (found.avg_temp.isna() == (found.row_count == 0)).all()
    assert rows.temp_adjusted.min() <= found.predicted_temp.min() <= found.predicted_temp.max() <= rows.temp_adjusted.max()
