"""What a trip should cost: fares learned from earlier trips by their miles and seconds.

Past trips are first summarised in a grid of miles and seconds, each cell with
its trips and its median fare.  The grid's steps grow with the values, so it
has a few thousand cells at most, however many trips there are.  A plane is
then fitted through the cells by least absolute deviations, which a few absurd
fares, or trips of absurd length, hardly move.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.operators.dedup import latest_trip_versions

SPLIT = datetime(2017, 1, 1)
#: What a fare is estimated from; a trip lacking one is estimated from the other.
MEASURES = ("trip_miles", "trip_seconds")
#: Units of the measures in which usual trips are about 1 long, so that none outweighs the other.
UNITS = {"trip_miles": 3.0, "trip_seconds": 600.0}
STEPS_PER_DOUBLING = 6


def _known(column: str) -> Column:
    """A measure in its unit, null where it is missing or negative."""
    return F.when(F.col(column) >= 0, F.col(column).cast("double") / UNITS[column])


def fare_cells(past: DataFrame) -> DataFrame:
    """Per cell of the grid: its trips, and their median miles, seconds (both in their units) and fare.

    Trips without a fare are left out.  Those without miles or seconds have
    cells of their own.  Medians come from summaries that merge, so each task
    ships one row per cell.
    """
    known = past.where("fare is not null").select(F.col("fare").cast("double"), *[_known(c).alias(c) for c in MEASURES])
    cell = {f"{c}_step": F.floor(F.log2(1 + F.col(c)) * STEPS_PER_DOUBLING) for c in MEASURES}
    return (known.withColumns(cell).groupBy(*cell)
            .agg(F.count(F.lit(1)).alias("trips"),
                 *[F.percentile_approx(c, 0.5, 1000).alias(c) for c in (*MEASURES, "fare")]))


def least_absolute_fit(inputs: np.ndarray, fares: np.ndarray, weights: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Coefficients with the smallest weighted sum of absolute errors relative to a row's size.

    Found by repeated weighted least squares.  Dividing each row by its size
    keeps a single very long trip from steering the whole plane.
    """
    size = np.abs(inputs).sum(axis=1)
    rows, target, pull = inputs / size[:, None], fares / size, weights.astype(float)
    for _ in range(rounds):
        root = np.sqrt(pull)
        found = np.linalg.lstsq(rows * root[:, None], target * root, rcond=None)[0]
        pull = weights / np.maximum(np.abs(target - rows @ found), 1e-4)
    return found


def fare_formula(past: DataFrame) -> Column:
    """An expression for a trip's fare by ``trip_miles`` and ``trip_seconds``, learned from ``past``.

    Only the grid's cells reach the driver.  The result is never negative, and
    null only if no past trip has a fare.
    """
    cells = fare_cells(past).toPandas()
    if cells.empty:
        return F.lit(None).cast("double")

    def fitted(*measures: str) -> Column | None:
        rows = cells.dropna(subset=list(measures))
        if rows.empty:
            return None
        inputs = np.column_stack([np.ones(len(rows)), *[rows[c].to_numpy(float) for c in measures]])
        base, *slopes = least_absolute_fit(inputs, rows["fare"].to_numpy(float), rows["trips"].to_numpy()).tolist()
        return sum((F.lit(k) * _known(c) for k, c in zip(slopes, measures)), F.lit(base))

    # A sum is null if one of its measures is, so the first formula that a trip has all measures for counts.
    formulas = [fitted(*MEASURES), *[fitted(c) for c in MEASURES], fitted()]
    return F.greatest(F.coalesce(*[f for f in formulas if f is not None]), F.lit(0.0))


def trip_fare_estimates(trips: DataFrame, split: datetime = SPLIT) -> DataFrame:
    """trip_id, fare and estimate of each trip that starts at ``split`` or later, learned from those before.

    The latest version of each trip counts.  Trips without a start are left
    out.  No amount of the later trips is used.
    """
    current = latest_trip_versions(trips.select("trip_id", "export_seq", "trip_start_ts", "fare", *MEASURES))
    at = F.lit(split).cast("timestamp_ntz")
    estimate = fare_formula(current.where(F.col("trip_start_ts") < at))
    return current.where(F.col("trip_start_ts") >= at).select("trip_id", "fare", estimate.alias("estimate"))
