"""Edge rows on both sides of every threshold, with results derived by hand
from the published rules. Trips and zones here are made up for the test."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tripyard.operators.zones import zone_dimension

NOW = datetime(2025, 1, 6, 6, 0, tzinfo=timezone.utc)
SRC = "/lake/landing/yellow/year=2024/month=01/yellow_tripdata_2024-01.parquet"
BASE_PICKUP = datetime(2024, 1, 10, 8, 0, 0)  # a Wednesday

YELLOW = T.StructType([
    T.StructField("VendorID", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])

ZONES = [
    (1, "EWR", "Newark Airport", "EWR"),
    (4, "Manhattan", "Alphabet City", "Yellow Zone"),
    (7, "Queens", "Astoria", "Boro Zone"),
    (132, "Queens", "JFK Airport", "Airports"),
    (138, "Queens", "LaGuardia Airport", "Airports"),
    (264, "Unknown", "N/A", "N/A"),
    (265, "N/A", "Outside of NYC", "N/A"),
]

UNSET = object()


def trip(case, secs=900, pickup=BASE_PICKUP, dropoff=UNSET, distance=3.0, fare=15.0, tip=3.0, total=18.0, pu=4, do=132):
    if dropoff is UNSET:
        dropoff = None if pickup is None else pickup + timedelta(seconds=secs)
    return (case, pickup, dropoff, 1.0, distance, 1.0, "N", pu, do, 1, fare, 0.0, 0.5, tip, 0.0, 0.3, total, 2.5, None, SRC)


CASES = {
    1: trip(1),
    2: trip(2, secs=100),
    3: trip(3, secs=0),
    4: trip(4, secs=-1),
    5: trip(5, dropoff=None),
    6: trip(6, secs=14400),
    7: trip(7, secs=14401),
    8: trip(8, secs=86400),
    9: trip(9, secs=86401),
    10: trip(10, distance=0.0),
    11: trip(11, distance=None),
    12: trip(12, distance=60.0),
    13: trip(13, distance=100.0),
    14: trip(14, distance=100.01),
    15: trip(15, total=300.0),
    16: trip(16, total=1000.0),
    17: trip(17, total=1000.01),
    18: trip(18, fare=750.0),
    19: trip(19, fare=750.01),
    20: trip(20, fare=-1.0),
    21: trip(21, tip=0.0),
    22: trip(22, tip=None),
    23: trip(23, do=1),
    24: trip(24, pu=264, do=264),
    25: trip(25, pu=999),
    26: trip(26, pu=None),
    27: trip(27, pickup=datetime(2021, 1, 1, 8, 0)),
    28: trip(28, pickup=datetime(2024, 1, 13, 8, 0)),
    29: trip(29, pickup=datetime(2024, 1, 10, 4, 0)),
    30: trip(30, pickup=datetime(2024, 1, 10, 5, 0)),
    31: trip(31, pickup=datetime(2024, 1, 10, 12, 0)),
    32: trip(32, pickup=datetime(2024, 1, 10, 17, 0)),
    33: trip(33, pickup=datetime(2024, 1, 10, 22, 0)),
    34: trip(34, pickup=None, dropoff=None),
    35: trip(35, pu=264, do=4),
}


def test_newark_is_not_an_airport(spark):
    zones = zone_dimension(spark.createDataFrame(ZONES, "LocationID bigint, Borough string, Zone string, service_zone string"))
    flags = {r.location_id: (r.is_airport_zone, r.is_mapped_zone) for r in zones.collect()}
    assert flags[1] == (False, True)
    assert flags[132] == (True, True) and flags[138] == (True, True)
    assert flags[264] == (False, False) and flags[265] == (False, False)
    assert zones.filter(F.col("is_airport_zone").isNull() | F.col("is_mapped_zone").isNull()).count() == 0
