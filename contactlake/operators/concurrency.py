"""How many spans of time are open at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def wall_micros(time: Column) -> Column:
    """Microseconds from 1970 of a wall time, whatever the session's time zone."""
    days = F.date_diff(time.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    second = (F.extract(F.lit("SECOND"), time) * MICROS).cast("long")
    return (days * 86400 + F.hour(time) * 3600 + F.minute(time) * 60) * MICROS + second


def concurrency(spans: DataFrame, group: str, start: str, end: str, seconds: int = 1800) -> DataFrame:
    """Open spans per group and interval: how many in all, at most at once, and the time they cover.

    A span holds ``start`` and not ``end``, which are wall times; it must not be empty.
    Starts and ends are added up per interval, and a running total carries open spans
    on, so a long span costs two rows and not one per interval.  Intervals
    in which nothing starts or ends are filled in at the end.
    """
    width = seconds * MICROS
    edges = F.array(F.struct(wall_micros(F.col(start)).alias("at"), F.lit(1).alias("step")),
                    F.struct(wall_micros(F.col(end)).alias("at"), F.lit(-1).alias("step")))
    moments = spans.select(group, F.inline(edges))
    # A span that ends as an interval begins is over by then, so its end belongs to the interval before.
    last = F.col("at") - F.when(F.col("step") < 0, 1).otherwise(0)
    number = ((last - F.pmod(last, F.lit(width))) / width).cast("bigint")
    merged = moments.withColumn("interval", number).groupBy(group, "interval", "at").agg(
        F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("starts"))
    inside = Window.partitionBy(group, "interval").orderBy("at")
    counted = merged.withColumn("open", F.sum("step").over(inside)).groupBy(group, "interval").agg(
        F.sum("step").alias("change"), F.sum("starts").alias("starts"), F.max("open").alias("rise"),
        F.sum(F.col("step") * ((F.col("interval") + 1) * width - F.col("at"))).alias("covered"))
    order = Window.partitionBy(group).orderBy("interval")
    carried = counted.select(
        "*", (F.sum("change").over(order) - F.col("change")).alias("before"), F.sum("change").over(order).alias("after"),
        F.lead("interval").over(order).alias("next"))
    busy = F.struct(F.col("interval").alias("interval"), (F.col("before") + F.col("starts")).alias("total"),
                    (F.col("before") + F.greatest("rise", F.lit(0))).alias("peak"),
                    (F.col("before") * width + F.col("covered")).alias("covered"))
    quiet = F.when((F.col("after") > 0) & (F.col("next") > F.col("interval") + 1), F.transform(
        F.sequence(F.col("interval") + 1, F.col("next") - 1),
        lambda at: F.struct(at.alias("interval"), F.col("after").alias("total"), F.col("after").alias("peak"),
                            (F.col("after") * width).alias("covered"))))
    rows = carried.select(group, F.inline(F.concat(F.array(busy), F.coalesce(quiet, F.array().cast(
        "array<struct<interval: bigint, total: bigint, peak: bigint, covered: bigint>>")))))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return rows.select(group, F.timestamp_add("SECOND", F.col("interval") * seconds, epoch).alias("interval_start"),
                       "total", "peak", (F.col("covered") / MICROS).alias("seconds"))
