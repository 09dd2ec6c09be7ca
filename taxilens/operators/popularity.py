"""Payment-method popularity and most visited areas.

All counts are grouped sums with map-side partial aggregation; rankings run
over the already aggregated counts (at most one row per company and area or
payment pair), partitioned by company, so no window ever sees raw trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.values import area_or_zero, text_or_empty
from taxilens.operators.nesting import nest_as_list
from taxilens.operators.trips import trip_area_visits


def company_area_visit_counts(trips: DataFrame) -> DataFrame:
    """company, area, visits: each trip of a named company visits its pickup and
    drop-off area (null as 0); a trip inside one area counts twice."""
    return (trip_area_visits(trips)
            .groupBy("company", "area")
            .agg(F.count(F.lit(1)).alias("visits")))


def top_hotspots(trips: DataFrame, n: int = 5) -> DataFrame:
    """company, rank, area, visits for the n most visited areas per named company.

    Ties go to the smaller area number.
    """
    counts = company_area_visit_counts(trips)
    w = Window.partitionBy("company").orderBy(F.col("visits").desc(), F.col("area").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("company", "rank", "area", "visits"))


def hotspot_report(trips: DataFrame, n: int = 5) -> DataFrame:
    """One record per named company: areas = its top n areas, best first."""
    nested = nest_as_list(top_hotspots(trips, n), "company", ["area"], "areas",
                          order_by=["rank"])
    return nested.select("company", F.transform("areas", lambda r: r["area"]).alias("areas"))


MAX_BROADCAST_AREAS = 100_000


def hotspots_with_area_names(trips: DataFrame, areas: DataFrame, n: int = 5) -> DataFrame:
    """top_hotspots labelled with area_name and side (null for unknown areas such as 0).

    community_areas is the city's fixed list of 77 areas.  It is broadcast
    after checking that it really is small; a larger table is joined with
    a shuffle instead.
    """
    names = areas.select(F.col("area_no").alias("area"), "area_name", "side")
    if names.limit(MAX_BROADCAST_AREAS + 1).count() <= MAX_BROADCAST_AREAS:
        names = F.broadcast(names)
    return (top_hotspots(trips, n).join(names, "area", "left")
            .select("company", "rank", "area", "visits", "area_name", "side"))


def approx_company_area_visit_counts(trips: DataFrame) -> DataFrame:
    """Visit counts per named company and area within 0.1% of the company's visits.

    The area key space is small (77 areas plus 0), so the map-side partial
    aggregation already bounds the shuffle to companies x areas rows per
    task; the exact count is then the cheapest estimate, with zero error.
    """
    return company_area_visit_counts(trips)


def approx_top_hotspots(trips: DataFrame, n: int = 5) -> DataFrame:
    """Top n areas per named company within the stated count error (exact counts)."""
    return top_hotspots(trips, n)


def _payment(trips: DataFrame) -> DataFrame:
    return trips.select("company", area_or_zero("area_id").alias("area_id"),
                        text_or_empty("payment_type").alias("payment_type"))


def payment_type_counts(trips: DataFrame) -> DataFrame:
    """payment_type (null as ''), trips."""
    return (trips.select(text_or_empty("payment_type").alias("payment_type"))
            .groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips")))


def top_payment_type(trips: DataFrame) -> DataFrame:
    """The single most used payment type, ties to the smaller name (UTF-8 byte order)."""
    return (payment_type_counts(trips)
            .orderBy(F.col("trips").desc(), F.col("payment_type").asc())
            .limit(1))


def company_area_payment_counts(trips: DataFrame) -> DataFrame:
    """company, area_id (null as 0), payment_type (null as ''), trips."""
    return (_payment(trips).groupBy("company", "area_id", "payment_type")
            .agg(F.count(F.lit(1)).alias("trips")))


def top_area_payment_by_company(trips: DataFrame) -> DataFrame:
    """Per company, its one most frequent (area_id, payment_type) pair.

    Ties go to the smaller area_id, then the smaller payment_type.
    """
    counts = company_area_payment_counts(trips)
    w = Window.partitionBy("company").orderBy(
        F.col("trips").desc(), F.col("area_id").asc(), F.col("payment_type").asc())
    return (counts.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1)
            .select("company", "area_id", "payment_type", "trips"))


def company_payment_report(trips: DataFrame) -> DataFrame:
    """One record per company: top = [(trips, area_id, payment_type)] of its best pair."""
    best = top_area_payment_by_company(trips)
    return best.select("company", F.array(F.struct("trips", "area_id", "payment_type"))
                       .alias("top"))


COMPANY_AREA_VISIT_COUNTS_SQL = """
SELECT company, area, count(*) AS visits FROM (
  SELECT company, coalesce(pickup_area, 0) AS area FROM trips WHERE company <> ''
  UNION ALL
  SELECT company, coalesce(dropoff_area, 0) AS area FROM trips WHERE company <> ''
) GROUP BY ALL
"""

TOP_HOTSPOTS_SQL = f"""
SELECT company, CAST(rank AS INTEGER) AS rank, area, visits FROM (
  SELECT *, row_number() OVER (PARTITION BY company ORDER BY visits DESC, area) AS rank
  FROM ({COMPANY_AREA_VISIT_COUNTS_SQL})
) WHERE rank <= 5
"""

HOTSPOTS_WITH_AREA_NAMES_SQL = f"""
SELECT h.company, h.rank, h.area, h.visits, a.area_name, a.side
FROM ({TOP_HOTSPOTS_SQL}) h LEFT JOIN community_areas a ON a.area_no = h.area
"""

PAYMENT_TYPE_COUNTS_SQL = """
SELECT coalesce(payment_type, '') AS payment_type, count(*) AS trips FROM trips GROUP BY ALL
"""

TOP_PAYMENT_TYPE_SQL = f"""
SELECT * FROM ({PAYMENT_TYPE_COUNTS_SQL}) ORDER BY trips DESC, payment_type LIMIT 1
"""

COMPANY_AREA_PAYMENT_COUNTS_SQL = """
SELECT company, coalesce(area_id, 0) AS area_id, coalesce(payment_type, '') AS payment_type,
       count(*) AS trips
FROM trips GROUP BY ALL
"""

TOP_AREA_PAYMENT_BY_COMPANY_SQL = f"""
SELECT company, area_id, payment_type, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY company ORDER BY trips DESC, area_id, payment_type)
    AS rn
  FROM ({COMPANY_AREA_PAYMENT_COUNTS_SQL})
) WHERE rn = 1
"""
