"""Schema and volume profiling of landed months, as grouped aggregations.

``footers`` is the per-file column catalog (service, dataset_month,
landing_uri, column_position, column_name, physical_type): one row per column
of each landed Parquet footer. Trip rows carry a ``dataset`` label 'YYYY-MM'
of the file they came from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import row_hash

# ---------------------------------------------------------------- contents


def content_fingerprint(rows: DataFrame, file: str) -> DataFrame:
    """``row_count`` and ``fingerprint`` of the rows of each value of the column ``file``.

    The fingerprint sums two independent 64-bit row hashes, so it depends on which rows there
    are and how often, not on their order or partitioning. No rows cross the network."""
    cols = [c for c in rows.columns if c != file]
    h1 = row_hash(cols)
    h2 = F.xxhash64(h1, *[F.col(c) for c in reversed(cols)])
    sums = rows.groupBy(file).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(h1.cast("decimal(38,0)")).alias("_h1"), F.sum(h2.cast("decimal(38,0)")).alias("_h2")
    )
    return sums.select(file, "row_count", F.sha2(F.concat_ws(":", "row_count", "_h1", "_h2"), 256).alias("fingerprint"))


# ---------------------------------------------------------------- schemas


def dataset_column(label: str) -> str:
    """Matrix column name of a dataset: '2022-01' -> '_2022_01'."""
    return "_" + label.replace("-", "_")


def _footer_rows(footers: DataFrame, service: str | None) -> DataFrame:
    f = footers if service is None else footers.filter(F.col("service") == service)
    return f.dropDuplicates(["landing_uri", "column_position"])


def _labels(footers: DataFrame) -> list[str]:
    """Dataset labels in order; bounded by the number of landed files."""
    return [r[0] for r in footers.select("dataset_month").distinct().orderBy("dataset_month").collect()]


def _matrix(footers: DataFrame, service: str, cell: Column, fill=None) -> tuple[DataFrame, list[str]]:
    f = _footer_rows(footers, service)
    labels = _labels(f)
    wide = f.groupBy(F.col("column_name").alias("column")).pivot("dataset_month", labels).agg(cell)
    cols = [F.col("column")]
    for label in labels:
        c = F.col(f"`{label}`")
        if fill is not None:
            c = F.coalesce(c, F.lit(fill))
        cols.append(c.alias(dataset_column(label)))
    return wide.select(*cols), labels


def schema_presence(footers: DataFrame, service: str) -> DataFrame:
    """Column x dataset matrix: true when the dataset's file has the column.
    Names compare exactly (case counts); rows sorted by name."""
    wide, _ = _matrix(footers, service, F.count(F.lit(1)) > 0, fill=False)
    return wide.orderBy("column")


def schema_types(footers: DataFrame, service: str) -> DataFrame:
    """Column x dataset matrix of declared types, NULL where absent."""
    wide, _ = _matrix(footers, service, F.first("physical_type"))
    return wide.orderBy("column")


def schema_drift(footers: DataFrame, service: str) -> DataFrame:
    """Rows of the type matrix whose column has two or more declared types.
    A column missing from some months but with one type is not drift."""
    f = _footer_rows(footers, service)
    drifting = (
        f.groupBy(F.col("column_name").alias("column"))
        .agg(F.count_distinct("physical_type").alias("_types"))
        .filter(F.col("_types") > 1)
        .select("column")
    )
    wide, _ = _matrix(footers, service, F.first("physical_type"))
    return wide.join(drifting, "column", "left_semi").orderBy("column")


def schema_signature(footers: DataFrame) -> DataFrame:
    """Order-independent 'name:type' signature per file, and a group number per
    distinct signature of a service, in order of the first month using it."""
    f = _footer_rows(footers, None)
    per = f.groupBy("service", "dataset_month").agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("column_name", "physical_type"))),
                lambda s: F.concat(s["column_name"], F.lit(":"), s["physical_type"]),
            ),
            ",",
        ).alias("signature"),
        F.count(F.lit(1)).alias("n_columns"),
    )
    first_use = per.groupBy("service", "signature").agg(F.min("dataset_month").alias("_first"))
    numbered = first_use.withColumn(
        "schema_group",
        F.dense_rank().over(Window.partitionBy("service").orderBy("_first")).cast("int"),
    )
    return per.join(numbered.drop("_first"), ["service", "signature"]).select(
        "service", "dataset_month", "signature", F.col("n_columns").cast("long"), "schema_group"
    )


def synced_schema(footers: DataFrame, service: str) -> DataFrame:
    """The schema a month-partitioned table follows: the newest month's columns
    and types in file order, with how many months carried each column and how
    many declared it with another type. Names match regardless of case and take
    the newest spelling; columns only in older months are dropped."""
    f = _footer_rows(footers, service).withColumn("_key", F.lower("column_name"))
    newest = f.agg(F.max("dataset_month").alias("_newest"))
    latest = f.join(newest, f["dataset_month"] == newest["_newest"]).select(
        "_key", "column_position", "column_name", F.col("physical_type").alias("_newest_type")
    )
    stats = (
        f.join(latest.select("_key", "_newest_type"), "_key")
        .groupBy("_key")
        .agg(
            F.count_distinct("dataset_month").alias("months_present"),
            F.count_distinct(
                F.when(F.col("physical_type") != F.col("_newest_type"), F.col("dataset_month"))
            ).alias("months_retyped"),
        )
    )
    return (
        latest.join(stats, "_key")
        .select(
            F.col("column_position").cast("int"),
            "column_name",
            F.col("_newest_type").alias("physical_type"),
            F.col("months_present").cast("long"),
            F.col("months_retyped").cast("long"),
        )
        .orderBy("column_position")
    )


# ---------------------------------------------------------------- columns


def _unpivot(stats_row: DataFrame, columns: list[tuple[str, str]], fields: list[str], keys: list[str]) -> DataFrame:
    """Turn one aggregated row per key with per-column fields ``<field>__<i>``
    into one row per (key, column)."""
    structs = [
        F.struct(
            F.lit(name).alias("column"),
            F.lit(dtype).alias("dtype"),
            *[F.col(f"{fld}__{i}").alias(fld) for fld in fields],
        )
        for i, (name, dtype) in enumerate(columns)
    ]
    return stats_row.select(*keys, F.inline(F.array(*structs)))


def _pct(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, F.lit(100.0) * part / whole).otherwise(F.lit(0.0))


def _exact_stats(df: DataFrame, name: str, dtype: str, *keys: str) -> DataFrame:
    """Rows, NULLs and exact distinct values of one column, per key if any."""
    c = F.col(f"`{name}`")
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(c.isNull()).alias("nulls"), F.count_distinct(c).alias("n_unique")
    )
    return stats.select(*keys, "_rows", F.lit(name).alias("column"), F.lit(dtype).alias("dtype"), "nulls", "n_unique")


def column_profile(df: DataFrame, approx: bool = False, rsd: float = 0.02) -> DataFrame:
    """Per column: Spark type name, NULL percentage and distinct non-NULL count
    (exact, or an approximate sketch for very wide or large tables); most
    NULL-heavy first. Sketches take one pass over the table. Exact counts take
    one for each column, which reads that column alone: together they would
    copy every row once per column."""
    columns = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    count = (lambda c: F.approx_count_distinct(c, rsd)) if approx else F.count_distinct
    if approx:
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, (name, _) in enumerate(columns):
            c = F.col(f"`{name}`")
            aggs += [F.count_if(c.isNull()).alias(f"nulls__{i}"), count(c).alias(f"n_unique__{i}")]
        long = _unpivot(df.agg(*aggs), columns, ["nulls", "n_unique"], ["_rows"])
    else:
        long = reduce(DataFrame.union, (_exact_stats(df, name, dtype) for name, dtype in columns))
    n_name = "n_unique_approx" if approx else "n_unique"
    return long.select(
        "column",
        "dtype",
        _pct(F.col("nulls"), F.col("_rows")).alias("null_pct"),
        F.col("n_unique").cast("long").alias(n_name),
    ).orderBy(F.col("null_pct").desc(), "column")


def _declared(footers: DataFrame, service: str, table_columns: list[str]) -> DataFrame:
    """(dataset, column) pairs each month's footer declares, with the column
    reported under the table's spelling (matched regardless of case)."""
    spelling = {c.lower(): c for c in table_columns}
    mapping = F.create_map(*[x for k, v in spelling.items() for x in (F.lit(k), F.lit(v))])
    f = _footer_rows(footers, service)
    return (
        f.select(
            F.col("dataset_month").alias("dataset"),
            mapping[F.lower("column_name")].alias("column"),
        )
        .filter(F.col("column").isNotNull())
        .distinct()
    )


def _per_dataset_stats(trips: DataFrame, columns: list[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(columns):
        c = F.col(f"`{name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"nulls__{i}"))
    return trips.groupBy("dataset").agg(*aggs)


def month_column_profile(trips: DataFrame, footers: DataFrame, service: str) -> DataFrame:
    """Per landed month and each column its footer declares: rows, NULL
    percentage and exact distinct count. Columns a month lacks have no row."""
    columns = [c for c in trips.columns if c not in ("dataset", "source_file")]
    long = reduce(DataFrame.union, (_exact_stats(trips, c, "", "dataset") for c in columns))
    declared = _declared(footers, service, columns)
    return long.join(declared, ["dataset", "column"], "left_semi").select(
        "dataset",
        "column",
        F.col("_rows").cast("long").alias("rows"),
        _pct(F.col("nulls"), F.col("_rows")).alias("null_pct"),
        F.col("n_unique").cast("long").alias("n_unique"),
    )


# ---------------------------------------------------------------- volume


def datasets_of(footers: DataFrame, service: str) -> DataFrame:
    """Every landed month of a service, from the footer catalog."""
    return _footer_rows(footers, service).select(F.col("dataset_month").alias("dataset")).distinct()


def _year_month(label: Column) -> list[Column]:
    return [
        F.substring(label, 1, 4).try_cast("int").alias("year"),
        F.substring(label, 6, 2).try_cast("int").alias("month"),
    ]


def records_per_month(trips: DataFrame, datasets: DataFrame) -> DataFrame:
    """Rows per landed month, whether its footer or its trips show it; one with no rows has 0."""
    counts = trips.groupBy("dataset").agg(F.count(F.lit(1)).alias("_n"))
    return (
        datasets.join(counts, "dataset", "full").where("dataset is not null")
        .select(
            "dataset",
            *_year_month(F.col("dataset")),
            F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("total_records"),
        )
        .orderBy("year", "month")
    )


PICKUP_CANDIDATES = ("tpep_pickup_datetime", "lpep_pickup_datetime", "pickup_datetime")


def pickup_column(columns: list[str]) -> str | None:
    for name in PICKUP_CANDIDATES:
        if name in columns:
            return name
    return None


def records_per_day(trips: DataFrame, datasets: DataFrame) -> DataFrame:
    """Rows with a pickup time per distinct pickup date of each landed month."""
    ts_name = pickup_column(trips.columns)
    if ts_name is None:
        ts = F.lit(None).cast("timestamp")
    else:
        ts = F.col(ts_name)
    counts = trips.groupBy("dataset").agg(
        F.count(ts).alias("_total"), F.count_distinct(F.to_date(ts)).alias("_days")
    )
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("long")
    days = F.coalesce(F.col("_days"), F.lit(0)).cast("int")
    return (
        datasets.join(counts, "dataset", "full").where("dataset is not null")
        .select(
            "dataset",
            *_year_month(F.col("dataset")),
            total.alias("total_records"),
            days.alias("active_days"),
            F.when(days > 0, total / days).otherwise(F.lit(0.0)).alias("avg_records_per_day"),
        )
        .orderBy("year", "month")
    )


def size_by_month_number(per_month: DataFrame) -> DataFrame:
    """Per calendar month across years: count of landed months and the mean,
    least and greatest row counts."""
    return (
        per_month.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("datasets_count"),
            F.avg("total_records").cast("double").alias("avg_records"),
            F.min("total_records").cast("long").alias("min_records"),
            F.max("total_records").cast("long").alias("max_records"),
        )
        .orderBy("month")
    )


def dataset_volume(trips: DataFrame, footers: DataFrame, service: str) -> DataFrame:
    """Per landed month: rows, the columns its own footer declares, cells, and
    NULL cells over only those columns. A month whose footer isn't catalogued has
    its rows, and no columns."""
    columns = [c for c in trips.columns if c not in ("dataset", "source_file")]
    stats = _per_dataset_stats(trips, columns)
    long = _unpivot(stats, [(c, "") for c in columns], ["nulls"], ["dataset", "_rows"])
    declared = _declared(footers, service, columns)
    nulls = long.join(declared, ["dataset", "column"], "left_semi").groupBy("dataset").agg(
        F.sum("nulls").alias("_null_cells")
    )
    ncols = (
        _footer_rows(footers, service)
        .groupBy(F.col("dataset_month").alias("dataset"))
        .agg(F.count(F.lit(1)).alias("_ncols"))
    )
    rows = stats.select("dataset", "_rows")
    rc = F.coalesce(F.col("_rows"), F.lit(0)).cast("long")
    cc = F.coalesce(F.col("_ncols"), F.lit(0)).cast("int")
    cells = (rc * cc).cast("long")
    nc = F.coalesce(F.col("_null_cells"), F.lit(0)).cast("long")
    return (
        ncols.join(rows, "dataset", "full").where("dataset is not null")
        .join(nulls, "dataset", "left")
        .select(
            "dataset",
            *_year_month(F.col("dataset")),
            rc.alias("rows_count"),
            cc.alias("columns_count"),
            cells.alias("cells_count"),
            nc.alias("null_cells"),
            cells.alias("total_cells"),
            _pct(nc, cells).alias("null_pct"),
        )
        .orderBy("year", "month")
    )


def volume_overview(per_dataset: DataFrame) -> DataFrame:
    """One row over the per-dataset volumes; zeros when there are none."""
    return per_dataset.agg(
        F.count(F.lit(1)).cast("long").alias("datasets_count"),
        F.coalesce(F.sum("rows_count"), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.avg("rows_count"), F.lit(0.0)).cast("double").alias("avg_records_per_month"),
        F.coalesce(F.min("rows_count"), F.lit(0)).cast("long").alias("min_records_month"),
        F.coalesce(F.max("rows_count"), F.lit(0)).cast("long").alias("max_records_month"),
        F.coalesce(F.avg("null_pct"), F.lit(0.0)).cast("double").alias("avg_null_pct"),
    )


def year_label(years: list[int]) -> str:
    """'YYYY' for one year, 'first-last' for several, 'empty' for none."""
    if not years:
        return "empty"
    lo, hi = min(years), max(years)
    return f"{lo}" if lo == hi else f"{lo}-{hi}"

