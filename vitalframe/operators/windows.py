"""Window operators that stay balanced when one subject holds a large share of rows.

A plain `Window.partitionBy("subject_id")` sends every row of a subject to one
task; a long-stay subject can hold a third of all samples. These operators
split each group into fixed-size blocks of consecutive positions and copy the
few rows a trailing frame needs from the previous block (a halo), so the
shuffle key is `(group, block)` and no task holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 8192
#: Sorting a million vitals rows takes a task some 120 MB.
TASK_ROWS = 1_000_000


def tasks_for(spark: SparkSession, rows: int) -> list[int]:
    """The number of partitions to ask for so that a task takes TASK_ROWS of `rows` rows; none if the session's own number is enough."""
    tasks = -(-rows // TASK_ROWS)
    return [tasks] if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else []


def dealt_by_size(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """`df`, which has `rows` rows, dealt by `keys` so that windows and joins on them hold about TASK_ROWS rows a task.

    Spark joins small partitions of a window, but can't split large ones.
    """
    tasks = tasks_for(df.sparkSession, rows)
    return df.repartition(*tasks, *keys) if tasks else df


def trailing_window_blocks(
    df: DataFrame,
    group_cols: list[str],
    pos_col: str,
    frame_rows: int,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> tuple[DataFrame, Window, Column]:
    """Prepare `df` for a trailing frame of `frame_rows` rows over dense positions.

    `pos_col` must be a dense 0-based position within the group. Returns the
    frame with halo copies added, a window spec partitioned by group and block,
    and a predicate that keeps only the original rows once the window has run.
    """
    halo = frame_rows - 1
    if block_rows <= halo:
        raise ValueError("block_rows must exceed the frame length")
    pos = F.col(pos_col)
    in_tail = F.pmod(pos, F.lit(block_rows)) >= F.lit(block_rows - halo)
    copies = F.when(in_tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    framed = (
        df.withColumn("_halo", F.explode(copies))
        .withColumn("_block", F.floor(pos / F.lit(block_rows)).cast("long") + F.col("_halo"))
    )
    spec = Window.partitionBy(*group_cols, "_block").orderBy(pos_col).rowsBetween(-halo, 0)
    return framed, spec, F.col("_halo") == 0


def rolling_sample_std(
    df: DataFrame,
    group_cols: list[str],
    pos_col: str,
    value_col: str,
    out_col: str,
    frame_rows: int = 10,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Sample standard deviation of `value_col` over the current and previous rows.

    Missing values occupy a slot of the frame but add nothing; fewer than two
    values give NULL.
    """
    framed, spec, keep = trailing_window_blocks(df, group_cols, pos_col, frame_rows, block_rows)
    return (
        framed.withColumn(out_col, F.stddev_samp(value_col).over(spec))
        .where(keep)
        .drop("_halo", "_block")
    )
