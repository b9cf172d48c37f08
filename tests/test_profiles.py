"""Schema and volume reports and quality checks on rows counted by hand."""

from __future__ import annotations

import pytest

from tripyard.operators import profiling as P
from tripyard.operators.quality import Suite, accepted_values, suite_report

FOOTERS = "service string, dataset_month string, landing_uri string, column_position int, column_name string, physical_type string"


@pytest.fixture()
def footers(spark):
    months = {
        "2023-12": [("id", "int64"), ("fee", "int64")],
        "2024-01": [("id", "int64"), ("Fee", "double"), ("flag", "string")],
        "2024-02": [("id", "int64"), ("fee", "double")],
    }
    rows = [("yellow", m, f"/{m}", i, *column) for m, columns in months.items() for i, column in enumerate(columns)]
    return spark.createDataFrame([*rows, rows[0], ("green", "2023-12", "/g", 0, "other", "string")], FOOTERS)


@pytest.fixture()
def trips(spark):
    return spark.createDataFrame([
        ("2023-12", 1, 2.0, None), ("2023-12", 1, None, None), ("2023-12", 3, 2.0, None), ("2023-12", None, 5.0, None),
        ("2024-01", 7, None, "Y"), ("2024-01", 8, None, None),
    ], "dataset string, id bigint, fee double, flag string")


def test_schema_matrices(footers):
    rows = lambda df: [tuple(r) for r in df.collect()]
    assert rows(P.schema_presence(footers, "yellow")) == [
        ("Fee", False, True, False), ("fee", True, False, True), ("flag", False, True, False), ("id", True, True, True),
    ]
    types = P.schema_types(footers, "yellow")
    assert types.columns == ["column", "_2023_12", "_2024_01", "_2024_02"]
    assert rows(types) == [
        ("Fee", None, "double", None), ("fee", "int64", None, "double"), ("flag", None, "string", None), ("id", "int64", "int64", "int64"),
    ]
    assert rows(P.schema_drift(footers, "yellow")) == [("fee", "int64", None, "double")]


@pytest.mark.parametrize("approx", [False, True])
def test_column_profile(trips, approx):
    found = [tuple(r) for r in P.column_profile(trips.drop("dataset"), approx).collect()]
    assert found == [
        ("flag", "string", pytest.approx(500 / 6), 1), ("fee", "double", 50.0, 2), ("id", "bigint", pytest.approx(100 / 6), 4),
    ]


def test_profile_of_each_month_covers_its_own_columns(trips, footers):
    found = {(r.dataset, r.column): (r.rows, r.null_pct, r.n_unique) for r in P.month_column_profile(trips, footers, "yellow").collect()}
    assert found == {
        ("2023-12", "id"): (4, 25.0, 2), ("2023-12", "fee"): (4, 25.0, 2),
        ("2024-01", "id"): (2, 0.0, 2), ("2024-01", "fee"): (2, 100.0, 0), ("2024-01", "flag"): (2, 50.0, 1),
    }


def test_volumes_and_their_overview(trips, footers):
    volumes = P.dataset_volume(trips, footers, "yellow")
    assert [(r.dataset, r.rows_count, r.columns_count, r.null_cells, r.null_pct) for r in volumes.collect()] == [
        ("2023-12", 4, 2, 2, 25.0), ("2024-01", 2, 3, 3, 50.0), ("2024-02", 0, 2, 0, 0.0),
    ]
    assert tuple(P.volume_overview(volumes).first()) == (3, 6, 2.0, 0, 4, 25.0)
    assert tuple(P.volume_overview(volumes.limit(0)).first()) == (0, 0, 0.0, 0, 0, 0.0)


def test_fingerprints_follow_the_rows_not_their_order(trips):
    prints = lambda df: {r.dataset: (r.row_count, r.fingerprint) for r in P.content_fingerprint(df, "dataset").collect()}
    first = prints(trips)
    assert {m: n for m, (n, _) in first.items()} == {"2023-12": 4, "2024-01": 2}
    assert prints(trips.orderBy("id").repartition(3)) == first
    changed = prints(trips.replace(8, 9, "id"))
    assert changed["2023-12"] == first["2023-12"] and changed["2024-01"] != first["2024-01"]
    assert prints(trips.union(trips))["2024-01"] != first["2024-01"]


def test_values_outside_the_list_are_counted(trips):
    assert {tuple(r) for r in accepted_values(trips, "id", (1, 3)).collect()} == {(7, 1), (8, 1)}
    report = suite_report(Suite("trips", trips, not_null=["fee"], unique=["id"], accepted_values={"id": (1, 3), "flag": ("Y",)}))
    assert {(r.check_name, r.column_name): (r.failures, r.passed) for r in report.collect()} == {
        ("not_null", "fee"): (3, False), ("unique", "id"): (1, False), ("accepted_values", "id"): (2, False), ("accepted_values", "flag"): (0, True),
    }
