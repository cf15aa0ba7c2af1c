"""Feature vectors and standardisation for the models.

Standardisation subtracts the mean and divides by the sample deviation (divisor
n - 1) of the fit set; a feature with zero deviation scales to 0.0. The fit is
one distributed aggregation (MLlib's ``StandardScaler``); applying it is a
projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Features of the warm/cold classifiers, in vector order.
CLASSIFICATION_FEATURES = ("latitude", "longitude", "pres_adjusted", "depth_approx")
# Features of the temperature regressors, in vector order.
REGRESSION_FEATURES = ("latitude", "longitude", "pres_adjusted")
# Features of the water-mass clustering, in vector order.
CLUSTER_FEATURES = ("latitude", "longitude", "pres_adjusted", "temp_adjusted")


def scaling_stages(cols: Sequence[str], out: str = "features"):
    """Assembler and scaler stages producing a standardised vector ``out``."""
    return [
        VectorAssembler(inputCols=list(cols), outputCol=f"{out}_unscaled", handleInvalid="error"),
        StandardScaler(inputCol=f"{out}_unscaled", outputCol=out, withMean=True, withStd=True),
    ]


def fit_scaler(fit_set: DataFrame, cols: Sequence[str], out: str = "features") -> PipelineModel:
    """Fit the standardisation of ``cols`` on the rows of ``fit_set`` where all are finite.

    Raises when there is no such row. An infinite value later scales to an infinite one.
    """
    return Pipeline(stages=scaling_stages(cols, out)).fit(finite_rows(fit_set, cols))


def standardized_columns(model: PipelineModel, df: DataFrame, cols: Sequence[str],
                         keep: Sequence[str] = ("reading_id",), prefix: str = "z_",
                         vector: str = "features") -> DataFrame:
    """Apply a fitted scaler and expand its vector into ``z_<feature>`` doubles."""
    arr = vector_to_array(F.col(vector))
    return model.transform(df).select(
        *keep, *[arr[i].alias(f"{prefix}{c}") for i, c in enumerate(cols)])


def finite_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose columns all hold finite numbers, which is what a fit needs."""
    for c in cols:
        df = df.filter(F.abs(F.col(c)) < float("inf"))
    return df
