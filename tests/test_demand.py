"""Demand over time and between zones, and the grain of trip files, on rows counted by hand."""

from datetime import date

from tripyard.operators.demand import demand_changes, trip_grain, zone_flows

TRIP = ("service_type string, pickup_date date, pu_location_id long, do_location_id long, total_amount double, "
        "trip_distance double, trip_duration_minutes double, is_valid_duration boolean")


def zones(spark):
    return spark.createDataFrame([(1, "North", "Pier"), (2, "South", "Pier")], "location_id long, borough string, zone_name string")


def trip(day, pu=1, do=2, total=10.0, minutes=5.0, valid=True):
    return ("green", day, pu, do, total, 1.0, minutes, valid)


def test_demand_compares_with_the_calendar_period_before(spark):
    sunday, monday, wednesday = date(2024, 3, 31), date(2024, 4, 1), date(2024, 4, 3)
    rows = [trip(sunday), trip(monday, total=20.0), trip(monday, total=None), trip(wednesday), trip(monday, pu=99),
            trip(monday, pu=None), trip(None)]
    got = {tuple(r)[:4]: tuple(r)[4:] for r in demand_changes(spark.createDataFrame(rows, TRIP), zones(spark)).collect()}
    assert got == {
        ("green", "North", "day", sunday): (1, 10.0, 0, None, None),
        ("green", "North", "day", monday): (2, 20.0, 1, 10.0, 1.0),
        ("green", "North", "day", wednesday): (1, 10.0, 0, None, None),
        ("green", "North", "week", date(2024, 3, 25)): (1, 10.0, 0, None, None),
        ("green", "North", "week", monday): (3, 15.0, 1, 10.0, 2.0),
        ("green", "North", "month", date(2024, 3, 1)): (1, 10.0, 0, None, None),
        ("green", "North", "month", monday): (3, 15.0, 1, 10.0, 2.0),
        ("green", None, "day", monday): (2, 10.0, 0, None, None),
        ("green", None, "week", monday): (2, 10.0, 0, None, None),
        ("green", None, "month", monday): (2, 10.0, 0, None, None),
    }


def test_zone_flows_rank_destinations_and_find_the_way_back(spark):
    day = date(2024, 1, 1)
    rows = [trip(day), trip(day, total=20.0, minutes=-3.0, valid=False), trip(day, do=1), trip(day, do=9), trip(day, pu=2, do=1),
            trip(day, do=None)]
    got = sorted(tuple(r)[1:7] + tuple(r)[8:] for r in zone_flows(spark.createDataFrame(rows, TRIP), zones(spark)).collect())
    assert got == [
        (1, 1, "Pier", "Pier", 1, 10.0, 5.0, 0.25, 2, 1),
        (1, 2, "Pier", "Pier", 2, 15.0, 5.0, 0.5, 1, 1),
        (1, 9, "Pier", None, 1, 10.0, 5.0, 0.25, 3, 0),
        (2, 1, "Pier", "Pier", 1, 10.0, 5.0, 1.0, 1, 2),
    ]


def test_trip_grain_tells_copies_from_clashes(spark):
    rows = [("a", 1, 0.0, 5.0), ("a", 1, -0.0, 5.0), ("a", 1, 2.0, 5.0), ("a", None, None, None), ("a", None, None, None),
            ("b", 1, 1.0, 2.5), ("b", 1, 1.0, 2.5), ("b", 1, 1.0, 2.5)]
    df = spark.createDataFrame(rows, "m string, k int, tip double, total_amount double")
    assert sorted(map(tuple, trip_grain(df, "m", ["k"]).collect())) == [
        ("a", 5, 3, 2, 5.0, 1, False), ("b", 3, 1, 2, 5.0, 0, True)]
