"""Column names and types of the typed trips table and the raw export."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 trip fields in export order, with their typed column names and types.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("trip_id", T.StringType()),
    ("taxi_id", T.StringType()),
    ("trip_start_ts", T.TimestampNTZType()),
    ("trip_end_ts", T.TimestampNTZType()),
    ("trip_seconds", T.IntegerType()),
    ("trip_miles", T.DecimalType(10, 2)),
    ("pickup_tract", T.LongType()),
    ("dropoff_tract", T.LongType()),
    ("pickup_area", T.IntegerType()),
    ("dropoff_area", T.IntegerType()),
    ("fare", T.DecimalType(12, 2)),
    ("tips", T.DecimalType(12, 2)),
    ("tolls", T.DecimalType(12, 2)),
    ("extras", T.DecimalType(12, 2)),
    ("trip_total", T.DecimalType(12, 2)),
    ("payment_type", T.StringType()),
    ("company", T.StringType()),
    ("pickup_lat", T.DoubleType()),
    ("pickup_lon", T.DoubleType()),
    ("pickup_location", T.StringType()),
    ("dropoff_lat", T.DoubleType()),
    ("dropoff_lon", T.DoubleType()),
    ("dropoff_location", T.StringType()),
    ("area_id", T.IntegerType()),
]

TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]
N_TRIP_FIELDS = len(TRIP_FIELDS)

# Export bookkeeping carried by the typed trips table.
EXPORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("export_seq", T.LongType()),
    ("exported_at", T.TimestampNTZType()),
]

TRIPS_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in TRIP_FIELDS + EXPORT_FIELDS])
TRIPS_COLUMNS = TRIP_COLUMNS + [n for n, _ in EXPORT_FIELDS]

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

INGESTED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), True),
     T.StructField("line_no", T.LongType(), True)]
    + [T.StructField(n, t, True) for n, t in TRIP_FIELDS])

COMMUNITY_AREAS_SCHEMA = T.StructType([
    T.StructField("area_no", T.IntegerType(), True),
    T.StructField("area_name", T.StringType(), True),
    T.StructField("side", T.StringType(), True),
    T.StructField("centroid_lat", T.DoubleType(), True),
    T.StructField("centroid_lon", T.DoubleType(), True),
])

INT_FIELDS = [n for n, t in TRIP_FIELDS if isinstance(t, (T.IntegerType, T.LongType))]
MONEY_FIELDS = ["fare", "tips", "tolls", "extras", "trip_total"]
FLOAT_FIELDS = ["trip_miles", "pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon"]
TIME_FIELDS = ["trip_start_ts", "trip_end_ts"]
