"""Column expressions shared by the plans.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_length(c: str | Column) -> Column:
    """Characters (code points) after removing trailing spaces; null stays null."""
    return F.length(F.rtrim(col(c)))


def too_long(c: str | Column, limit: int) -> Column:
    """True when the value has more than `limit` characters once trailing spaces go.

    Never null: a null value is never too long.
    """
    return F.coalesce(trimmed_length(c) > F.lit(limit), F.lit(False))


def fit_length(c: str | Column, limit: int) -> Column:
    """Store a value that only fits once trailing spaces go without those spaces.

    Values within the limit are kept exactly as given.
    """
    c = col(c)
    return F.when(F.length(c) > F.lit(limit), F.rtrim(c)).otherwise(c)


def ts_text(c: str | Column) -> Column:
    """Wall-clock time as 'yyyy-MM-dd HH:mm:ss' text, fraction dropped, zone independent.

    The zoneless value is cast to text directly, which never consults the
    session time zone (formatting functions would).
    """
    return F.substring(col(c).cast("timestamp_ntz").cast("string"), 1, 19)


def parse_ts_text(c: str | Column) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss' back to a zoneless timestamp; bad text raises."""
    c = col(c)
    parsed = c.try_cast("timestamp_ntz")
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparsable sale time: "), c)).cast("timestamp_ntz")
                  ).otherwise(parsed)


def date_key(c: str | Column) -> Column:
    """yyyymmdd integer key of a date or timestamp; null stays null."""
    c = col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def norm_key(c: str | Column) -> Column:
    """Trim surrounding spaces and lower-case: merges case and padding variants."""
    return F.lower(F.trim(col(c)))


def sale_kind(c: str | Column = "transaction_type") -> Column:
    """'sale', 'return' or null for any other type, ignoring case and padding."""
    k = norm_key(c)
    return F.when(k == "sale", F.lit("sale")).when(k == "return", F.lit("return"))


def file_date(c: str | Column = "feed_file") -> Column:
    """The yyyymmdd date embedded in a feed file name, or null when it has none."""
    digits = F.regexp_extract(col(c), r"(\d{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def typed_lit(value, spark_type: str) -> Column:
    return F.lit(value).cast(spark_type)
