"""The eight hand-worked trips, made up to pin report boundaries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from taxilens.schema import TRIPS_SCHEMA

HAND_TRIPS = [
    # seq, company, start, miles, pickup, dropoff, area_id, fare, tips, tolls, extras, payment
    (1, "A", "2015-01-15", "10.00", 8, 32, 37, "20.00", "2.00", "1.50", "1.00", "Cash"),
    (2, "A", "2015-01-15", "0.70", 8, 8, 37, "5.00", "0.00", "0.00", "0.00", "Cash"),
    (3, "A", "2015-06-26", "14.30", 8, 76, 37, "30.00", "5.00", "3.00", "2.00", "Credit Card"),
    (4, "A", "2015-02-01", "0.00", 8, 0, 37, "4.00", "1.00", "0.00", "0.00", "Cash"),
    (5, "B", "2013-12-31", "30.00", 8, 56, 37, "60.00", "10.00", "2.00", "0.00", "Credit Card"),
    (6, "B", "2014-01-01", "0.71", 32, 8, 38, "6.00", "0.00", "0.50", "0.50", "Cash"),
    (7, "", "2014-05-24", "0.20", 32, 32, 38, "3.25", "0.00", "4.00", "0.00", "Cash"),
    (8, "B", "2014-01-02", "21.00", 8, 32, 37, "40.00", "0.00", "0.00", "0.00", "Dispute"),
]


def hand_trips(spark):
    """The eight hand-worked trips, as a trips table."""
    rows = []
    for seq, company, day, miles, pu, do, area, fare, tips, tolls, extras, pay in HAND_TRIPS:
        start = dt.datetime.fromisoformat(day)
        values = {c: None for c in TRIPS_SCHEMA.names}
        values.update(export_seq=seq, company=company, trip_start_ts=start,
                      trip_miles=Decimal(miles), pickup_area=pu, dropoff_area=do, area_id=area,
                      fare=Decimal(fare), tips=Decimal(tips), tolls=Decimal(tolls),
                      extras=Decimal(extras), payment_type=pay, trip_id=f"t{seq}",
                      exported_at=start)
        rows.append(tuple(values[c] for c in TRIPS_SCHEMA.names))
    return spark.createDataFrame(rows, TRIPS_SCHEMA)
