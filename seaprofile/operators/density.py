"""Density of sea water, and denser water found above lighter water."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from seaprofile.functions import parse_number
from seaprofile.operators.features import finite_rows
from seaprofile.operators.plain_sql import clean_sql, number_sql
from seaprofile.operators.versions import PROFILE_KEY, PROFILE_VERSION_UPSERT_SQL

# The UNESCO 1983 equation of state (EOS-80): polynomials in temperature (°C), from the
# constant term on. Density at the surface is that of pure water plus terms in salinity
# S, S^1.5 and S². The secant bulk modulus has such terms for no, the first and the second
# power of pressure (bar).
DENSITY_TERMS = {
    0: (999.842594, 6.793952e-2, -9.095290e-3, 1.001685e-4, -1.120083e-6, 6.536332e-9),
    1: (8.24493e-1, -4.0899e-3, 7.6438e-5, -8.2467e-7, 5.3875e-9),
    1.5: (-5.72466e-3, 1.0227e-4, -1.6546e-6),
    2: (4.8314e-4,),
}
MODULUS_TERMS = (
    {0: (19652.21, 148.4206, -2.327105, 1.360477e-2, -5.155288e-5),
     1: (54.6746, -0.603459, 1.09987e-2, -6.1670e-5), 1.5: (7.944e-2, 1.6483e-2, -5.3009e-4)},
    {0: (3.239908, 1.43713e-3, 1.16092e-4, -5.77905e-7),
     1: (2.2838e-3, -1.0981e-5, -1.6078e-6), 1.5: (1.91075e-4,)},
    {0: (8.50935e-5, -6.12293e-6, 5.2787e-8), 1: (-9.9348e-7, 2.0816e-8, 9.1697e-10)},
)

# Smallest difference (kg/m³) that counts as an inversion.
INVERSION_EXCESS = 0.03


def _terms(terms: dict[float, tuple[float, ...]], salinity: Column, temperature: Column) -> Column:
    total = F.lit(0.0)
    for power, coefficients in terms.items():
        value = F.lit(0.0)
        for coefficient in reversed(coefficients):
            value = value * temperature + coefficient
        total = total + value * F.pow(salinity, F.lit(float(power)))
    return total


def sea_water_density(salinity: Column, temperature: Column, pressure: Column) -> Column:
    """Density in kg/m³ from salinity, temperature (°C) and pressure (dbar) by EOS-80."""
    bar = pressure / 10
    modulus = sum((_terms(terms, salinity, temperature) * F.pow(bar, F.lit(float(power)))
                   for power, terms in enumerate(MODULUS_TERMS)), F.lit(0.0))
    return _terms(DENSITY_TERMS, salinity, temperature) / (1 - bar / modulus)


def density_inversions(clean: DataFrame, excess: float = INVERSION_EXCESS) -> DataFrame:
    """Neighbouring levels of a profile of which the upper is denser by more than ``excess``.

    ``clean`` rows carry the profile key, ``psal_adjusted`` as text and its flag; rows
    without a good, finite salinity from 0 on are left out. Both densities are taken at
    the levels' mean pressure, so that depth itself makes no difference.
    """
    salty = clean.filter((F.col("psal_adjusted_qc") == "1") & F.col("cycle_number").isNotNull()
                         & F.col("direction").isNotNull()).withColumn("salinity", parse_number("psal_adjusted"))
    levels = (finite_rows(salty, ("pres_adjusted", "temp_adjusted", "salinity")).filter("salinity >= 0")
              .groupBy(*PROFILE_KEY, F.col("pres_adjusted").alias("upper_dbar"))
              .agg(F.avg("temp_adjusted").alias("temp"), F.avg("salinity").alias("salinity")))
    lower = F.lead(F.struct("upper_dbar", "temp", "salinity")).over(W.partitionBy(*PROFILE_KEY).orderBy("upper_dbar"))
    middle = (F.col("upper_dbar") + F.col("lower.upper_dbar")) / 2
    difference = (sea_water_density(F.col("salinity"), F.col("temp"), middle)
                  - sea_water_density(F.col("lower.salinity"), F.col("lower.temp"), middle))
    return (levels.withColumn("lower", lower).filter(F.col("lower").isNotNull())
            .select(*PROFILE_KEY, "upper_dbar", F.col("lower.upper_dbar").alias("lower_dbar"),
                    difference.alias("density_excess"))
            .filter(F.col("density_excess") > excess))


def _density_sql(level: str) -> str:
    def terms(by_power: dict) -> str:
        return " + ".join(f"pow({level}.salinity, {power}) * ({' + '.join(f'({c!r}) * pow({level}.temp, {i})' for i, c in enumerate(cs))})"
                          for power, cs in by_power.items())

    modulus = " + ".join(f"pow(bar, {i}) * ({terms(t)})" for i, t in enumerate(MODULUS_TERMS))
    return f"({terms(DENSITY_TERMS)}) / (1 - bar / ({modulus}))"


DENSITY_INVERSIONS_SQL = f"""
WITH levels AS (
  SELECT {', '.join(PROFILE_KEY)}, pres_adjusted AS dbar, avg(temp_adjusted) AS temp, avg(psal) AS salinity
  FROM (SELECT *, {number_sql('psal_adjusted')} AS psal
        FROM ({clean_sql(f"({PROFILE_VERSION_UPSERT_SQL}) v", (*PROFILE_KEY, 'psal_adjusted', 'psal_adjusted_qc'))}) c) s
  WHERE psal_adjusted_qc = '1' AND isfinite(psal) AND psal >= 0 AND isfinite(pres_adjusted)
    AND isfinite(temp_adjusted) AND cycle_number IS NOT NULL AND direction IS NOT NULL
  GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY {', '.join(PROFILE_KEY)} ORDER BY dbar) AS n FROM levels)
SELECT * FROM (
  SELECT {', '.join(f'a.{c}' for c in PROFILE_KEY)}, a.dbar AS upper_dbar, b.dbar AS lower_dbar,
         {_density_sql('a')} - {_density_sql('b')} AS density_excess
  FROM (SELECT a, b, (a.dbar + b.dbar) / 20 AS bar
        FROM numbered a JOIN numbered b USING ({', '.join(PROFILE_KEY)}) WHERE a.n + 1 = b.n) pairs) d
WHERE density_excess > 0.03
"""
