"""Store revenue forecast: a weekday mean over the whole history, recent weeks weighing most.

All stores are forecast for the same days, those after the last sale day of the
whole chain. A store's forecast for a day is the weighted mean of its
revenue on that weekday since its first sale. Days without sales count as zero, and a week's
weight halves every `half_life` weeks, so a closed store's forecast fades to zero.
Sales without a store are forecast like one more store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 28
HALF_LIFE_WEEKS = 8


def forecast_store_daily_revenue(daily: DataFrame, horizon_days: int = HORIZON_DAYS,
                                 half_life: int = HALF_LIFE_WEEKS) -> DataFrame:
    """`daily` is (store_id, sale_date, revenue); returns one row per store and future day."""
    end = daily.agg(F.max("sale_date")).first()[0]
    days = daily.groupBy("store_id").agg(F.min("sale_date").alias("first")).select(
        "store_id", F.explode(F.sequence("first", F.lit(end))).alias("sale_date"))
    weight = F.pow(F.lit(0.5), F.floor(F.datediff(F.lit(end), "sale_date") / 7) / half_life)
    both = (daily.select("store_id", "sale_date", (F.coalesce("revenue", F.lit(0)).cast("double") * weight).alias("sold"), F.lit(0.0).alias("weight"))
            .unionByName(days.select("store_id", "sale_date", F.lit(0.0).alias("sold"), weight.alias("weight"))))
    profile = both.groupBy("store_id", F.dayofweek("sale_date").alias("day_of_week")).agg(
        (F.sum("sold") / F.sum("weight")).alias("mean"))
    ahead = F.sequence(F.date_add(F.lit(end), 1), F.date_add(F.lit(end), horizon_days))
    return profile.select(
        "store_id", F.explode(F.filter(ahead, lambda d: F.dayofweek(d) == F.col("day_of_week"))).alias("forecast_date"),
        "day_of_week", F.round("mean", 2).alias("forecast_revenue"), F.lit(end).alias("history_end"))
