"""Model jobs: warm/cold classification, temperature regression, water-mass clustering.

The labelled, split table is built once per job and persisted while models
are fitted on it; the label threshold is the mean over all clean rows, taken
before the split. Reports a job must leave behind (split sizes, importances,
coefficients, centres) are written under the session's shared folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaprofile.operators import clusters, distributions, evaluation, models, sampling, summaries, tuning
from seaprofile.operators.features import (
    CLASSIFICATION_FEATURES,
    CLUSTER_FEATURES,
    REGRESSION_FEATURES,
    finite_rows,
    fit_scaler,
    standardized_columns,
)
from seaprofile.functions import trimmed_platform
from seaprofile.plans.common import clean, clean_with, scan
from seaprofile.sources.readings import in_even_parts
from seaprofile.sources.sinks import write_table
from seaprofile.sources.workspace import run_dir

CLASSIFIERS = ("logistic", "forest")
REGRESSORS = ("linear", "forest")


def labelled_from_cache(clean_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split clean rows and cache them, then label them against the mean of the cached rows.

    Returns (labelled rows, cached table); the caller unpersists the cached
    table. The mean comes from the cache, so the input is read once.
    """
    split = models.spread(sampling.train_test_split(clean_rows)).persist(
        StorageLevel.MEMORY_AND_DISK)
    mean = split.agg(F.avg("temp_adjusted")).first()[0]
    labelled = summaries.warm_cold_labels(split, threshold=mean if mean is not None else 0.0,
                                          carry=("split",))
    return labelled, split


def _train(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == "train")


def _test(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == "test")


def _fit_classifier(df: DataFrame, kind: str):
    return models.fit_classifier(_train(df), CLASSIFICATION_FEATURES, kind)


def _written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write a result under the shared folder and continue from the written table."""
    path = f"{run_dir(spark, job)}/result"
    write_table(df, path)
    return spark.read.parquet(path)


def _scored_test(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    df, cached = labelled_from_cache(clean(spark, tables_dir))
    try:
        model = _fit_classifier(df, kind)
        scored = models.score_classifier(model, _test(df), keep=("reading_id", "label")).select(
            "reading_id", "label", "probability", "prediction")
        return _written(spark, scored, f"{kind}_classifier")
    finally:
        cached.unpersist()


def logistic_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows scored by logistic regression fitted on the training rows; written."""
    return _scored_test(spark, tables_dir, "logistic")


def forest_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows scored by a 10-tree forest fitted on the training rows; written."""
    return _scored_test(spark, tables_dir, "forest")


def classifier_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importances of the warm/cold forest, ranked."""
    df, cached = labelled_from_cache(clean(spark, tables_dir))
    try:
        model = _fit_classifier(df, "forest")
    finally:
        cached.unpersist()
    return models.feature_importances(spark, model, CLASSIFICATION_FEATURES)


def classification_results(spark: SparkSession, clean_rows: DataFrame
                           ) -> tuple[DataFrame, DataFrame]:
    """Fit both classifiers on a clean table; (metrics, forest importances), both computed.

    metrics: model, auc (exact, test rows), n_train, n_test, is_best (logistic on a tie).
    """
    df, cached = labelled_from_cache(clean_rows)
    try:
        n = {r.split: r["count"] for r in df.groupBy("split").count().collect()}
        n_train, n_test = n.get("train", 0), n.get("test", 0)
        rows = []
        fitted = {}
        for kind in CLASSIFIERS:
            fitted[kind] = _fit_classifier(df, kind)
            scored = models.score_classifier(fitted[kind], _test(df), keep=("label",))
            auc = evaluation.roc_auc(scored, "probability", "label").first().auc
            rows.append((kind, auc, n_train, n_test))
    finally:
        cached.unpersist()
    metrics = spark.createDataFrame(rows, "model string, auc double, n_train bigint, n_test bigint")
    result = evaluation.best_model(metrics, "auc", CLASSIFIERS).select(
        "model", "auc", "n_train", "n_test", "is_best")
    importances = models.feature_importances(spark, fitted["forest"], CLASSIFICATION_FEATURES)
    return result, importances


def warm_cold_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test AUC of logistic regression and forest, split sizes, and the better model.

    Also writes the forest's importances as a report beside the metrics.
    """
    metrics, importances = classification_results(spark, clean(spark, tables_dir))
    out = run_dir(spark, "warm_cold_classification")
    write_table(metrics, f"{out}/metrics")
    write_table(importances, f"{out}/forest_importances")
    return spark.read.parquet(f"{out}/metrics")


def warm_probability_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean row scored by the logistic model fitted on the training rows; written."""
    df, cached = labelled_from_cache(clean(spark, tables_dir))
    try:
        model = _fit_classifier(df, "logistic")
        scored = models.score_classifier(model, df, keep=("reading_id",))
        return _written(spark, scored, "warm_probability_scoring")
    finally:
        cached.unpersist()


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification features standardised with all clean rows' statistics."""
    labelled = summaries.warm_cold_labels(clean(spark, tables_dir))
    scaler = fit_scaler(labelled, CLASSIFICATION_FEATURES)
    return standardized_columns(scaler, labelled, CLASSIFICATION_FEATURES)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows with a 'train' or 'test' split, 70/30, seed 42."""
    return sampling.train_test_split(clean(spark, tables_dir))


def regression_split(clean_rows: DataFrame) -> DataFrame:
    """Clean rows split and dealt out for the temperature regressions, cached."""
    return models.spread(sampling.train_test_split(clean_rows)).persist(StorageLevel.MEMORY_AND_DISK)


def _fit_regressor(df: DataFrame, kind: str):
    return models.fit_regressor(_train(df), REGRESSION_FEATURES, "temp_adjusted", kind)


def _predicted_test(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    df = regression_split(clean(spark, tables_dir))
    try:
        predicted = models.predict_regressor(_fit_regressor(df, kind), _test(df))
        return _written(spark, predicted, f"{kind}_regressor")
    finally:
        df.unpersist()


def linear_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows predicted by least squares fitted on the training rows; written."""
    return _predicted_test(spark, tables_dir, "linear")


def forest_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows predicted by a 10-tree forest fitted on the training rows; written."""
    return _predicted_test(spark, tables_dir, "forest")


def linear_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients per standard deviation and intercept of least squares on all clean rows."""
    model = models.fit_regressor(clean(spark, tables_dir), REGRESSION_FEATURES, "temp_adjusted",
                                 "linear")
    return models.coefficients(spark, model, REGRESSION_FEATURES)


def regressor_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variance importances of the temperature forest, ranked."""
    df = regression_split(clean(spark, tables_dir))
    try:
        model = _fit_regressor(df, "forest")
    finally:
        df.unpersist()
    return models.feature_importances(spark, model, REGRESSION_FEATURES)


def regression_results(spark: SparkSession, clean_rows: DataFrame
                       ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit both regressors on a clean table; (metrics, linear coefficients, forest importances).

    metrics: model, rmse, r2 (test rows, about the test mean), n_test, is_best (linear on a tie).
    """
    df = regression_split(finite_rows(clean_rows, (*REGRESSION_FEATURES, "temp_adjusted")))
    try:
        fitted = {kind: _fit_regressor(df, kind) for kind in REGRESSORS}
        rows = []
        for kind in REGRESSORS:
            scored = fitted[kind].transform(_test(df))
            m = evaluation.regression_metrics(scored, "temp_adjusted",
                                              {kind: F.col("prediction")}).first()
            rows.append((kind, m.rmse, m.r2, m.n))
    finally:
        df.unpersist()
    metrics = spark.createDataFrame(rows, "model string, rmse double, r2 double, n_test bigint")
    result = evaluation.best_model(metrics, "r2", REGRESSORS).select(
        "model", "rmse", "r2", "n_test", "is_best")
    return (result, models.coefficients(spark, fitted["linear"], REGRESSION_FEATURES),
            models.feature_importances(spark, fitted["forest"], REGRESSION_FEATURES))


def temperature_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test RMSE and R² of least squares and forest, and the better model.

    Also writes the linear coefficients and the forest's importances as reports.
    """
    metrics, coefs, importances = regression_results(spark, clean(spark, tables_dir))
    out = run_dir(spark, "temperature_regression")
    write_table(metrics, f"{out}/metrics")
    write_table(coefs, f"{out}/linear_coefficients")
    write_table(importances, f"{out}/forest_importances")
    return spark.read.parquet(f"{out}/metrics")


def predicted_temperature_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature by depth band over the whole region, also where no float has measured; written."""
    rows = regression_split(clean(spark, tables_dir))
    try:
        measured = distributions.geo_band_temp_grid(rows)
        return _written(spark, tuning.predicted_map(_fit_regressor(rows, "forest"), measured),
                        "predicted_temperature_map")
    finally:
        rows.unpersist()


def regressor_tuning_by_float(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest depth that predicts unseen floats best; the chosen forest is saved beside the result.

    ``tuning.load_regressor`` reads the forest back from the folder ``model`` there.
    """
    rows = (clean_with(spark, tables_dir, ("platform_number",))
            .withColumn("platform_number", trimmed_platform()).filter(F.col("platform_number").isNotNull()))
    out = run_dir(spark, "regressor_tuning_by_float")
    tuning.tune_depth(rows, REGRESSION_FEATURES, "temp_adjusted", "platform_number", out)
    return spark.read.parquet(f"{out}/scores")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of -pres_adjusted against the warm/cold label."""
    labelled = summaries.warm_cold_labels(clean(spark, tables_dir))
    return evaluation.roc_auc(labelled, -F.col("pres_adjusted"), "label")


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of -pres_adjusted through at most 1,000 thresholds."""
    labelled = summaries.warm_cold_labels(clean(spark, tables_dir))
    return evaluation.roc_auc_binned(labelled, -F.col("pres_adjusted"), "label")


def best_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of two fixed scores standing for two models, and the better one."""
    labelled = summaries.warm_cold_labels(clean(spark, tables_dir))
    scores = {"pressure_score": -F.col("pres_adjusted"), "latitude_score": -F.col("latitude")}
    rows = None
    for name, score in scores.items():
        auc = evaluation.roc_auc(labelled, score, "label").select(
            F.lit(name).alias("model"), "auc")
        rows = auc if rows is None else rows.unionByName(auc)
    return evaluation.best_model(rows, "auc", tuple(scores)).select("model", "auc", "is_best")


def fixed_rules() -> dict:
    """Two fixed temperature predictions standing for two models, first preferred on a tie."""
    return {
        "pressure_rule": 15 - F.col("pres_adjusted") / 128,
        "latitude_rule": 10 - F.col("latitude") / 16,
    }


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and R² of two fixed temperature rules over all clean rows."""
    return evaluation.regression_metrics(clean(spark, tables_dir), "temp_adjusted", fixed_rules())


def best_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two fixed rules' RMSE and R², and the better one by R²."""
    rules = fixed_rules()
    metrics = evaluation.regression_metrics(clean(spark, tables_dir), "temp_adjusted", rules)
    return evaluation.best_model(metrics, "r2", tuple(rules)).select(
        "model", "rmse", "r2", "is_best")


def capped_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows sampled to an expected 50,000, seed 42."""
    return sampling.capped_sample(clean(spark, tables_dir), 50_000, 42)


# The clustering sample is dealt out the same way wherever it is fitted on.
SAMPLE_PARTITIONS = 16


def clustering_sample(clean_rows: DataFrame, cap: int = 50_000, seed: int = 42) -> DataFrame:
    """The capped sample of a clean table with finite features, in a fixed order."""
    sample = sampling.capped_sample(clean_rows, cap, seed)
    return (finite_rows(sample, CLUSTER_FEATURES).repartition(SAMPLE_PARTITIONS, "reading_id")
            .sortWithinPartitions("reading_id", *CLUSTER_FEATURES))


def _sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clustering sample, cached; it has about 50,000 rows at most."""
    return clustering_sample(clean(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted four-cluster k-means on the standardised sample: each sample row's cluster.

    The sample is keyed, so the rows assigned are exactly the rows fitted on,
    recomputed rather than cached because the result is returned unevaluated.
    """
    sample = clustering_sample(clean(spark, tables_dir))
    wm = clusters.fit_clusters(sample)
    return wm.assign(sample).select("reading_id", "cluster")


def kmeans_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted centres in standardised units."""
    sample = _sample(spark, tables_dir)
    try:
        return clusters.fit_clusters(sample).centres_frame(spark)
    finally:
        sample.unpersist()


def kmeans_k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster cost for k from 2 to 8 on the standardised sample."""
    sample = _sample(spark, tables_dir)
    try:
        return clusters.k_sweep(spark, sample)
    finally:
        sample.unpersist()


def clustering_results(spark: SparkSession, rows: DataFrame, n_rows: int = 0):
    """Fit and summarise water masses over ``rows``; (model, summary, row count), all computed.

    ``n_rows``, an upper bound, tells how many parts many rows are cached in.
    """
    sample = in_even_parts(finite_rows(rows, CLUSTER_FEATURES), n_rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wm = clusters.fit_clusters(sample)
        # one row per cluster (k rows), computed while the sample is cached
        summary = spark.createDataFrame(
            clusters.cluster_summary(wm.assign(sample), CLUSTER_FEATURES).collect(),
            "cluster int, latitude double, longitude double, pres_adjusted double, "
            "temp_adjusted double, row_count bigint")
        size = sample.count()
    finally:
        sample.unpersist()
    return wm, summary, size


def water_mass_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four fitted water masses: size and mean values of each, over the sample.

    Also writes the sample size and the centres in standardised units.
    """
    wm, summary, size = clustering_results(spark, clustering_sample(clean(spark, tables_dir)))
    out = run_dir(spark, "water_mass_clustering")
    write_table(summary, f"{out}/summary")
    write_table(spark.createDataFrame([(size,)], "sample_size bigint"), f"{out}/sample_size")
    write_table(wm.centres_frame(spark), f"{out}/centres")
    return spark.read.parquet(f"{out}/summary")


def cluster_profile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the readings of each water mass, fitted on all clean rows, spread over the depth bands."""
    rows = in_even_parts(finite_rows(clean(spark, tables_dir), CLUSTER_FEATURES),
                         scan(spark, tables_dir).count()).persist(StorageLevel.MEMORY_AND_DISK)
    out = run_dir(spark, "cluster_profile_summary")
    try:
        write_table(clusters.band_shares(clusters.fit_clusters(rows).assign(rows)), out)
    finally:
        rows.unpersist()
    return spark.read.parquet(out)
