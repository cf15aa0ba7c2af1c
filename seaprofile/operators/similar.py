"""Profiles of other floats with the most similar vertical shape."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seaprofile.operators.versions import PROFILE_KEY

# Profiles are sorted so many times, each time along another curve through all shapes.
CURVES = 6
# On a curve, each profile is compared with at least so many before and after it.
NEIGHBOURS = 512
# Profiles that a task works on at once; a float never makes as many in its life.
BLOCK = 20_000

# Directions in which a curve distinguishes shapes, and the steps along each, as a power of two.
DIRECTIONS = 3
STEP_BITS = 18

PAIR_TYPE = ", ".join([*(f"{c} string" for c in PROFILE_KEY), *(f"other_{c} string" for c in PROFILE_KEY),
                       "distance double"])


def curve_place(shape: str, directions: np.ndarray, lowest: np.ndarray, width: float) -> Column:
    """Place of a shape on a Z-shaped curve through the space that the ``directions`` span.

    Along each direction a shape lies in one of many steps; the curve takes the highest
    bit of every direction first, then the next ones, so near places mean similar shapes.
    """
    bits = []
    for d, (direction, low) in enumerate(zip(directions, lowest)):
        along = sum((F.element_at(shape, i + 1) * float(w) for i, w in enumerate(direction)), F.lit(0.0))
        step = F.floor((along - float(low)) / float(width) * (1 << STEP_BITS))
        step = F.least(F.greatest(step, F.lit(0)), F.lit((1 << STEP_BITS) - 1))
        bits += [F.shiftleft(F.shiftright(step, b).bitwiseAND(F.lit(1)), b * DIRECTIONS + d) for b in range(STEP_BITS)]
    return reduce(Column.bitwiseOR, bits)


def nearest_in_order(floats: np.ndarray, shapes: np.ndarray, n: int, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, distances) of the ``n`` most similar of other floats' shapes near each place.

    Missing ones have an infinite distance. Where one float's profiles fill the places
    around a profile, the nearest places of other floats are taken instead.
    """
    found = np.zeros((len(floats), n), np.int64)
    distances = np.full((len(floats), n), np.inf)

    def keep(part: np.ndarray, near: np.ndarray, usable: np.ndarray) -> None:
        exact = np.sqrt(((shapes[part][:, None] - shapes[near]) ** 2).mean(axis=2))
        exact[~usable] = np.inf
        best = np.argsort(exact, axis=1, kind="stable")[:, :n]
        found[part, :best.shape[1]] = np.take_along_axis(near, best, 1)
        distances[part, :best.shape[1]] = np.take_along_axis(exact, best, 1)

    centred = shapes - shapes.mean(axis=0)
    lengths = (centred ** 2).sum(axis=1)
    for start in range(0, len(floats), 2 * neighbours):
        part = np.arange(start, min(start + 2 * neighbours, len(floats)))
        around = np.arange(max(0, start - neighbours), min(part[-1] + neighbours + 1, len(floats)))
        rough = lengths[around] - 2 * centred[part] @ centred[around].T
        rough[floats[part][:, None] == floats[around]] = np.inf
        best = np.argpartition(rough, min(n, len(around)) - 1, axis=1)[:, :n]
        keep(part, around[best], np.isfinite(np.take_along_axis(rough, best, 1)))
    lacking = np.isinf(distances[:, -1])
    for own_float in np.unique(floats[lacking]):
        own, others = np.flatnonzero(lacking & (floats == own_float)), np.flatnonzero(floats != own_float)
        if len(others):
            near = np.searchsorted(others, own)[:, None] + np.arange(-n, n)
            keep(own, others[np.clip(near, 0, len(others) - 1)], (near >= 0) & (near < len(others)))
    return found, distances


def similar_profiles(shapes: DataFrame, n: int = 5, curves: int = CURVES, neighbours: int = NEIGHBOURS,
                     seed: int = 42) -> DataFrame:
    """For each profile the ``n`` of other floats whose ``shape`` differs least, nearly always the true ones.

    All profiles are sorted along several curves that lead through similar shapes one
    after another. Each profile is compared with those of other floats near it on any
    of them; the best are kept. Work grows with the number of profiles, however dense.
    ``shapes`` is read several times and best a written table. Distances are root mean
    squares of the temperature differences.
    """
    n_levels = shapes.select(F.size("shape")).first()
    if n_levels is None:
        return shapes.sparkSession.createDataFrame([], PAIR_TYPE)
    at = [F.element_at("shape", i + 1) for i in range(n_levels[0])]
    pairs = [(i, j) for i in range(len(at)) for j in range(i, len(at))]
    row = shapes.agg(F.count(F.lit(1)), *[F.avg(c) for c in at], *[F.covar_pop(at[i], at[j]) for i, j in pairs]).first()
    covariance = np.zeros((len(at), len(at)))
    for (i, j), value in zip(pairs, row[len(at) + 1:]):
        covariance[i, j] = covariance[j, i] = value
    variances, vectors = np.linalg.eigh(covariance)
    main, means = vectors[:, -DIRECTIONS:].T, np.array(row[1:len(at) + 1])
    reach = 4 * float(np.sqrt(max(variances[-1], 1e-12)))
    n_parts = row[0] // BLOCK + 1
    draw = np.random.default_rng(seed)

    def compare(batches):
        table = pa.Table.from_batches(batches)
        n_blocks = len(table) // BLOCK + 1
        bounds = [len(table) * i // n_blocks for i in range(n_blocks + 1)]
        for start, end in zip(bounds, bounds[1:]):
            block = table.slice(start, end - start).combine_chunks()
            if not len(block):
                continue
            floats = block["platform_number"].combine_chunks().dictionary_encode().indices.to_numpy()
            values = np.array(block["shape"].combine_chunks().flatten()).reshape(len(block), -1)
            found, distances = nearest_in_order(floats, values, n, neighbours)
            own, rank = np.nonzero(np.isfinite(distances))
            keys = block.select(list(PROFILE_KEY))
            columns = [*keys.take(pa.array(own)).columns, *keys.take(pa.array(found[own, rank])).columns]
            yield from pa.table([*columns, pa.array(distances[own, rank])],
                                [f.split()[0] for f in PAIR_TYPE.split(", ")]).to_batches()

    candidates = None
    for _ in range(curves):
        # each curve turns the main directions and starts elsewhere, so that its borders differ
        turned = np.linalg.qr(draw.normal(size=(len(main), len(main))))[0] @ main
        lowest = turned @ means - reach * draw.uniform(1, 2, len(main))
        order = F.struct(curve_place("shape", turned, lowest, 3 * reach), *PROFILE_KEY)
        pairs_found = (shapes.select(*PROFILE_KEY, "shape", order.alias("order"))
                       .repartitionByRange(n_parts, "order").sortWithinPartitions("order").drop("order")
                       .mapInArrow(compare, PAIR_TYPE))
        candidates = pairs_found if candidates is None else candidates.unionByName(pairs_found)
    others = [f"other_{c}" for c in PROFILE_KEY]
    # found along several curves, a pair is kept once; a profile has some dozen candidates
    return (candidates.groupBy(*PROFILE_KEY)
            .agg(F.slice(F.array_sort(F.collect_set(F.struct("distance", *others))), 1, n).alias("best"))
            .select(*PROFILE_KEY, F.inline("best")).select(*PROFILE_KEY, *others, "distance"))
