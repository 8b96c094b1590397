"""Dense 1..N numbering in a global order without a single-task window.

`Window.orderBy(...)` with no partition moves every row to one task. Here the
rows are range-partitioned and sorted by Spark, tagged with
`monotonically_increasing_id` (partition index in the high bits, position in
the low bits), and written once to the checkpoint folder so the tags are
fixed. A table with one row per sort partition gives each partition's offset;
its size is bounded by the number of shuffle partitions, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import checkpoint_table

_LOW_BITS = 33


def dense_index(df: DataFrame, order: list[Column], out: str, out_type: str = "bigint") -> DataFrame:
    """Adds `out` = 1..N following `order` (which must be a total order for a stable result)."""
    spark = df.sparkSession
    tagged = checkpoint_table(spark, df.orderBy(*order).withColumn("_tag", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_tag"), _LOW_BITS)
    local = F.col("_tag") - F.shiftleft(part, _LOW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (
        tagged.withColumn("_part", part)
        .withColumn("_local", local)
        .join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + F.col("_local") + 1).cast(out_type))
        .drop("_tag", "_part", "_local", "_offset")
    )


def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float]) -> DataFrame:
    """Linearly interpolated percentiles (position p(n-1) among the sorted non-NULL values) per group.

    Exact, without holding a group's values in one aggregation buffer: the
    values are numbered by a distributed sort, each group's first position and
    size come from an aggregate, and only the two values bracketing each
    requested position are joined back. Returns one row per group with a
    column `p<index>` per probability, plus `n`.
    """
    vals = df.select(*group_cols, F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
    order = [F.col(g).asc_nulls_first() for g in group_cols] + [F.col("_v").asc()]
    numbered = dense_index(vals, order, "_pos")
    sizes = numbered.groupBy(*group_cols).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("n"))
    wanted = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])
    targets = sizes.select(*group_cols, "_start", "n", F.explode(wanted).alias("_q")).select(
        *group_cols,
        "n",
        F.col("_q.i").alias("_i"),
        (F.col("_q.p") * (F.col("n") - 1)).alias("_h"),
        "_start",
    )
    targets = targets.select(
        *group_cols,
        "n",
        "_i",
        (F.col("_h") - F.floor("_h")).alias("_frac"),
        (F.col("_start") + F.floor("_h")).cast("long").alias("_lo"),
        (F.col("_start") + F.ceil("_h")).cast("long").alias("_hi"),
    )
    pos_vals = numbered.select("_pos", "_v")
    lo = pos_vals.select(F.col("_pos").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = pos_vals.select(F.col("_pos").alias("_hi"), F.col("_v").alias("_vhi"))
    picked = targets.join(lo, "_lo").join(hi, "_hi").select(
        *group_cols, "n", "_i", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("_val")
    )
    keys = [*group_cols, "n"]
    return picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_val"))).alias(f"p{i}") for i in range(len(probs))]
    )
