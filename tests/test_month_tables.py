"""Month tables whose columns follow the newest month."""
from tripyard.sinks.writers import overwrite_months
from tripyard.sources.months import read_month_table


def test_columns_follow_the_newest_month(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    older = spark.createDataFrame([(2023, 12, 3, 1.5, "x")], "source_year int, source_month int, n bigint, Fee double, gone string")
    newer = spark.createDataFrame([(2024, 1, 2.5, 7, "new")], "source_year int, source_month int, n double, fee int, extra string")
    for rows, month in ((older, (2023, 12)), (newer, (2024, 1)), (older, (2023, 12))):
        overwrite_months(rows, path, months=[month])
    got = read_month_table(spark, path)
    assert [(f.name, f.dataType.simpleString()) for f in got.schema] == [
        ("n", "double"), ("fee", "int"), ("extra", "string"), ("source_year", "int"), ("source_month", "int")]
    assert sorted(map(tuple, got.collect())) == [(2.5, 7, "new", 2024, 1), (3.0, 1, None, 2023, 12)]
    assert [tuple(r) for r in read_month_table(spark, path, months=[(2023, 12)]).collect()] == [(3.0, 1, None, 2023, 12)]
    assert read_month_table(spark, path, months=[(2020, 1)]).count() == 0


def test_an_emptied_newest_month_still_names_the_columns(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    rows = spark.createDataFrame([(2023, 12, 3)], "source_year int, source_month int, n bigint")
    none = spark.createDataFrame([], "source_year int, source_month int, n double, extra string")
    overwrite_months(rows, path, months=[(2023, 12)])
    overwrite_months(none, path, months=[(2024, 1)])
    assert [tuple(r) for r in read_month_table(spark, path).collect()] == [(3.0, None, 2023, 12)]
