"""Depth bands of pressure and the approximate depth feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from seaprofile.functions.util import as_col

# Lower edges (dbar) of the Mid, Deep and Very Deep bands; each edge belongs to the deeper band.
BAND_EDGES = (100.0, 500.0, 1000.0)
# Band labels from shallow to deep, as the depth profile reports them.
BAND_LABELS = ("Surface (<100)", "Mid (100-500)", "Deep (500-1000)", "Very Deep (>1000)")


def depth_band(
    pres: str | Column,
    edges: Sequence[float] = BAND_EDGES,
    labels: Sequence[str] = BAND_LABELS,
) -> Column:
    """Label a pressure with its depth band.

    Values below the first edge (negative pressure included) get the first label,
    everything from the last edge up (positive infinity included) the last one.
    Null and NaN give null.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one more label than edges")
    p = as_col(pres)
    expr = F.when(p.isNull() | F.isnan(p), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(p < F.lit(float(edge)), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def band_rank(band: str | Column, labels: Sequence[str] = BAND_LABELS) -> Column:
    """Position 1..n of a band label from shallow to deep; unknown labels rank last."""
    b = as_col(band)
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = (F.when if expr is None else expr.when)(b == F.lit(label), F.lit(i))
    return expr.otherwise(F.lit(len(labels) + 1)).cast("int")


def depth_approx(pres: str | Column, divisor: float = 10.0) -> Column:
    """Pressure divided by a fixed ratio; a feature, not a depth in metres."""
    return as_col(pres) / F.lit(float(divisor))
