"""Raw files whose timestamps were written with nanosecond precision.

Spark reads Parquet TIMESTAMP(NANOS) columns only as plain longs, with
`spark.sql.legacy.parquet.nanosAsLong` on. The nanoseconds are then turned
into a zoneless microsecond timestamp with integer arithmetic (floor to the
microsecond, then an interval added to the epoch), which never consults
the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def nanos_to_timestamp_ntz(nanos: Column) -> Column:
    """Nanoseconds since 1970-01-01 (wall clock) to timestamp_ntz, floored to microseconds."""
    # Integer division of an exact multiple of 1000: no rounding through doubles.
    micros = (nanos - F.pmod(nanos, F.lit(1000))).cast("decimal(24,0)") / F.lit(1000)
    micros = micros.cast("bigint")
    seconds = (micros.cast("decimal(24,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def read_nanosecond_parquet(spark: SparkSession, path: str,
                            timestamp_columns: Sequence[str] = ("transaction_time",)) -> DataFrame:
    """Read files with nanosecond timestamps; each such column keeps its raw value as
    `nanos` (for a single column) or `<name>_nanos`, and becomes a timestamp_ntz.

    This turns `spark.sql.legacy.parquet.nanosAsLong` on for the whole session, and it has to stay on until the
    rows have been read. Other Parquet files with nanoseconds give plain numbers from then on, instead of an error.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    df = spark.read.parquet(path)
    for c in timestamp_columns:
        raw = "nanos" if len(timestamp_columns) == 1 else f"{c}_nanos"
        df = df.withColumnRenamed(c, raw).withColumn(c, nanos_to_timestamp_ntz(F.col(raw)))
    return df
