"""Shards of nearly equal bytes, found by histogram sort.

Documents are ordered by a hash of their text, then by a hash of their id. The
boundaries between shards are refined in rounds: each round counts the exact
bytes below every candidate boundary, over all partitions, and narrows each
boundary to one candidate interval until its error is within tolerance. Then
the rows are exchanged once. Copies of a text stay together unless a boundary
has to cut through a group larger than the tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.store import checkpoint_table

SHARDS = 24
#: Largest error of a boundary, as a share of one shard's bytes.
TOLERANCE = 0.002
#: Keys are 32 hexadecimal digits; each round looks at so many more of them.
DIGITS, KEY_DIGITS = 2, 32
#: Rows that one task numbers at a time.
ROWS_PER_RUN = 50_000


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(docs["text"], F.lit(""))
    made = {"size", "text_crc32", "shard", "slot", "place", "run", "before"}
    digits = [F.lpad(F.hex(h), KEY_DIGITS // 2, "0") for h in (F.xxhash64(text), F.xxhash64(docs["doc_id"], F.lit(1)))]
    return docs.select(
        *[docs[c] for c in docs.columns if c not in made],
        (F.octet_length(text) + F.lit(8).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.concat(*digits).alias("place"),
    )


def find_boundaries(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[str]:
    """The places where shards 1, 2, ... begin, so that all shards hold nearly equal bytes.

    `keys` has place and size. Whatever the number of rows, the driver sees at
    most 16 ** DIGITS sums a round for each open boundary.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    goals = {i: total * i / shards for i in range(1, shards)}
    allowed = tolerance * total / shards
    found: dict[int, str] = {}
    # An open boundary lies among the places that begin with `prefix`; `below` bytes come before them.
    opened = {i: ("", 0) for i in goals}
    for digits in range(DIGITS, KEY_DIGITS + 1, DIGITS):
        if not opened:
            break
        near = keys.filter(F.substring("place", 1, digits - DIGITS).isin({prefix for prefix, _ in opened.values()}))
        sums = sorted(near.groupBy(F.substring("place", 1, digits)).agg(F.sum("size")).collect())
        still = {}
        for i, (prefix, at) in opened.items():
            found[i] = prefix
            for candidate, size in sums:
                if not candidate.startswith(prefix):
                    continue
                short, over = goals[i] - at, at + size - goals[i]
                if short <= allowed or digits == KEY_DIGITS and 0 <= short < over:
                    found[i] = candidate
                    break
                if over > allowed and digits < KEY_DIGITS:
                    still[i] = (candidate, at)
                    break
                found[i] = candidate + "G"  # after every place that begins with the candidate
                if over >= 0:
                    break
                at += size
        opened = still
    return [found[i] for i in sorted(found)]


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """`docs` with size, text_crc32, shard and slot, the row's gapless number within its shard.

    A row's size is its text's UTF-8 bytes plus 8; a missing text has none.
    Shards hold nearly equal sizes. Rows equal in id and text cannot be told
    apart and stay together. Input columns named like a result are replaced.
    The same rows give the same shards in any order and partitioning.
    """
    keys = checkpoint_table(docs.sparkSession, _keyed(docs).select("place", "size"))
    boundaries = find_boundaries(keys, shards)
    runs = max(1, keys.count() // shards // ROWS_PER_RUN)
    shard = sum((F.col("place") >= b).cast("int") for b in boundaries) if boundaries else F.lit(0)

    def placed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("shard", shard).withColumn("run", F.pmod(F.xxhash64("place"), F.lit(runs)))

    # A shard is numbered run by run, so that no task orders a whole shard.
    counts = placed(keys).groupBy("shard", "run").count()
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("shard", "run", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "run").orderBy("place"))
    return placed(_keyed(docs)).withColumn("slot", number).join(before, ["shard", "run"]).withColumn("slot", F.col("before") + F.col("slot") - 1).drop("run", "before", "place")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder, `shard=N`, in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of 24 shards of nearly equal bytes each document belongs to, and its position there."""
    sharded = shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
