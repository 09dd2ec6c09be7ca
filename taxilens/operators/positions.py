"""Whether the areas that trips state agree with their coordinates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions.values import area_or_zero

STOPS = ("pickup", "dropoff")
#: The centroids go to every task, so there may be only so many.
MOST_AREAS = 10_000


def _usable(lat: str, lon: str) -> Column:
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def with_nearest_areas(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """``trips`` with nearest_pickup_area and nearest_dropoff_area.

    These are the areas whose centroids lie nearest on a sphere, ties going to
    the smaller number.  They are null where a stop has no usable coordinates.
    Trips keep their place: nothing is shuffled.  An area table of over
    ``MOST_AREAS`` usable rows is refused.
    """
    rows = (areas.where(_usable("centroid_lat", "centroid_lon")).select("area_no", "centroid_lat", "centroid_lon")
            .limit(MOST_AREAS + 1).toPandas().sort_values("area_no"))
    if len(rows) > MOST_AREAS:
        raise ValueError(f"more than {MOST_AREAS} areas")
    numbers, lats, lons = (rows[c].to_numpy() for c in rows.columns)

    @F.pandas_udf("int")
    def nearest(lat: pd.Series, lon: pd.Series) -> pd.Series:
        stops = pd.DataFrame({"lat": lat, "lon": lon})
        # Exports round positions to a few points, so each batch has few different ones.
        places = stops.drop_duplicates().dropna()
        found = []
        for start in range(0, len(places), 500):
            at = places.iloc[start:start + 500]
            north = np.sin(np.radians(at["lat"].to_numpy()[:, None] - lats) / 2) ** 2
            east = np.sin(np.radians(at["lon"].to_numpy()[:, None] - lons) / 2) ** 2
            shrink = np.cos(np.radians(at["lat"].to_numpy()))[:, None] * np.cos(np.radians(lats))
            found.extend(numbers[np.argmin(north + shrink * east, axis=1)])
        places = places.assign(area=pd.array(found, dtype="Int32"))
        return stops.merge(places, on=["lat", "lon"], how="left")["area"]

    def column(stop: str) -> Column:
        lat, lon = f"{stop}_lat", f"{stop}_lon"
        if not len(numbers):
            return F.lit(None).cast("int")
        usable = _usable(lat, lon)
        return nearest(F.when(usable, F.col(lat)), F.when(usable, F.col(lon)))

    return trips.withColumns({f"nearest_{stop}_area": column(stop) for stop in STOPS})


def misplaced_trips(located: DataFrame) -> DataFrame:
    """The trips of ``with_nearest_areas`` with a stop whose stated area, 0 if missing, isn't the nearest one."""
    pickup, dropoff = (F.coalesce(area_or_zero(f"{s}_area") != F.col(f"nearest_{s}_area"), F.lit(False)) for s in STOPS)
    return located.where(pickup | dropoff)


def area_position_counts(located: DataFrame) -> DataFrame:
    """Stops per kind, stated area and nearest area: stop, area, nearest_area, visits.  0 stands for unknown."""
    stop = lambda s: F.struct(F.lit(s).alias("stop"), area_or_zero(f"{s}_area").alias("area"),
                              area_or_zero(f"nearest_{s}_area").alias("nearest_area"))
    return (located.select(F.inline(F.array(*[stop(s) for s in STOPS])))
            .groupBy("stop", "area", "nearest_area").agg(F.count(F.lit(1)).alias("visits")))


AREA_POSITION_COUNTS_SQL = """
WITH stops AS (
  SELECT 'pickup' AS stop, coalesce(pickup_area, 0) AS area, pickup_lat AS lat, pickup_lon AS lon FROM trips
  UNION ALL SELECT 'dropoff', coalesce(dropoff_area, 0), dropoff_lat, dropoff_lon FROM trips
), places AS (
  SELECT DISTINCT lat, lon FROM stops WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), nearest AS (
  SELECT lat, lon, arg_min(area_no, (distance, area_no)) AS nearest_area FROM (
    SELECT lat, lon, area_no, sin(radians(lat - centroid_lat) / 2) ** 2
      + cos(radians(lat)) * cos(radians(centroid_lat)) * sin(radians(lon - centroid_lon) / 2) ** 2 AS distance
    FROM places, community_areas WHERE centroid_lat BETWEEN -90 AND 90 AND centroid_lon BETWEEN -180 AND 180
  ) GROUP BY ALL
)
SELECT stop, area, coalesce(nearest_area, 0) AS nearest_area, count(*) AS visits
FROM stops LEFT JOIN nearest USING (lat, lon) GROUP BY ALL
"""
