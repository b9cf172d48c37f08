"""Column expressions shared by the layers. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landing objects carry their dataset-month in the path: .../year=YYYY/month=MM/...
PATH = r"/([a-z]+)/year=(\d{4})/month=(\d{2})/"
#: The year and month alone. "++" gives no letter back, so a folder of another kind is passed over at once.
MONTH_FOLDERS = r"/[a-z]++/year=(\d{4}/month=\d{2})/"


def z(c: Column | str) -> Column:
    """coalesce(c, 0.0): a missing amount counts as zero."""
    return F.coalesce(_col(c), F.lit(0.0))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(cond: Column) -> Column:
    """A boolean that is false, never NULL, when its condition is NULL."""
    return F.coalesce(cond, F.lit(False))


def rate(flagged: Column, total: Column) -> Column:
    """flagged / total rounded half up to 5 decimals, in exact integer arithmetic.

    Equal to averaging 1.0/0.0 decimal literals, which keeps 5 decimals, so
    1/3 gives 0.33333 and 1/300000 gives 0.0.
    """
    k = flagged.cast("long")
    n = total.cast("long")
    return F.when(n > 0, F.call_function("div", k * 200000 + n, n * 2) / F.lit(100000.0))


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def month_label(year: Column, month: Column) -> Column:
    """Zero-padded 'YYYY-MM', NULL without a year or month."""
    return F.when(year.isNotNull() & month.isNotNull(), F.format_string("%04d-%02d", year, month))


def _path_month(path: Column) -> Column:
    """'YYYY/month=MM' of a landing path, or empty text. Year, month and label are all cut from this
    one expression, which Spark then evaluates once a row."""
    return F.regexp_extract(path, MONTH_FOLDERS, 1)


def path_year(path: Column) -> Column:
    return F.left(_path_month(path), F.lit(4)).try_cast("int")


def path_month(path: Column) -> Column:
    return F.right(_path_month(path), F.lit(2)).try_cast("int")


def path_service(path: Column) -> Column:
    s = F.regexp_extract(path, PATH, 1)
    return F.when(s != "", s)


def path_dataset(path: Column) -> Column:
    """'YYYY-MM' of a landing path, NULL when the path has no month."""
    month = _path_month(path)
    return F.when(month != "", F.concat(F.left(month, F.lit(4)), F.lit("-"), F.right(month, F.lit(2))))


def in_month(path: Column, year: int, month: int) -> Column:
    """Whether a landing path lies in a month's folder, whatever its file is called. A plain
    text condition, so it reaches the Parquet scan."""
    return path.contains(f"/year={year:04d}/month={month:02d}/")


def iso_instant(text: Column) -> Column:
    """Parse ISO-8601 text with an offset (fractional seconds optional) to a timestamp."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(text),
    )


def same(a: Column, b: Column) -> Column:
    """NULL-safe equality: NULL equals NULL and differs from any value."""
    return a.eqNullSafe(b)


def fingerprint_differs(prefix_a: str, prefix_b: str) -> Column:
    """True when (etag, last_modified, content_length) differ between two aliases."""
    return ~(
        same(F.col(f"{prefix_a}etag"), F.col(f"{prefix_b}etag"))
        & same(F.col(f"{prefix_a}last_modified"), F.col(f"{prefix_b}last_modified"))
        & same(F.col(f"{prefix_a}content_length"), F.col(f"{prefix_b}content_length"))
    )


def row_hash(cols: list[str]) -> Column:
    """A 64-bit hash of a whole row that also tells NULL from any value and
    keeps NULLs in different columns apart."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols])
    return F.xxhash64(*[F.col(c) for c in cols], nulls)
