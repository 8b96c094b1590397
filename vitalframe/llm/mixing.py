"""Mixing sources to target weights.

Each source's documents lie on an axis of words in a random but repeatable
order, twice over, and its target marks how far the mix reads along it. The
axis is cut into blocks. A splitting tree divides the sources' exact block
quotas among the output shards: every node draws, without replacement, how many
blocks of each source go left and how many go right. Each shard then takes its
own stretch of the source's permuted blocks, and orders them at random.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.store import checkpoint_table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and how often one source may repeat.
SHARE, REPEATS = 1.5, 2
SHARDS, BLOCK_WORDS, SEED = 64, 4096, 17
#: Documents that one task lays out at a time.
ROWS_PER_STRETCH = 50_000


def target_words(sizes: Sequence[int], weights: Sequence[float], share: float = SHARE, repeats: float = REPEATS) -> list[float]:
    """Words to take of each source: by weight, but never above `repeats` times its size.

    What a source cannot take goes to the others by weight.
    """
    targets = [0.0] * len(sizes)
    left, free = share * sum(sizes), list(range(len(sizes)))
    while free:
        per_weight = left / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * per_weight > repeats * sizes[i]]
        for i in full or free:
            targets[i] = float(repeats * sizes[i]) if full else weights[i] * per_weight
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free = [i for i in free if i not in set(full)]
    return targets


def split_quotas(quotas: Sequence[int], shards: int, seed: int = SEED) -> np.ndarray:
    """Blocks of each source (rows) that go to each shard (columns), all shards nearly equal.

    Recursive halving; at each node the blocks that go left are drawn from a
    multivariate hypergeometric distribution, so quotas are met exactly.
    """
    rng, out = np.random.default_rng(seed), np.zeros((len(quotas), shards), dtype=np.int64)

    def split(here: np.ndarray, low: int, high: int) -> None:
        if high - low == 1:
            out[:, low] = here
            return
        middle = (low + high) // 2
        left = rng.multivariate_hypergeometric(here, int(here.sum()) * (middle - low) // (high - low), method="marginals")
        split(left, low, middle)
        split(here - left, middle, high)

    split(np.asarray(quotas, dtype=np.int64), 0, shards)
    return out


def _sized(docs: DataFrame) -> DataFrame:
    made = {"size", "source_size", "target", "taken", "copies", "draw", "stretch", "group"}
    return docs.select(
        *[docs[c] for c in docs.columns if c not in made],
        F.regexp_count(F.coalesce(docs["text"], F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(docs["doc_id"], docs["text"]).alias("draw"),
        F.struct(docs["source"].isNull().alias("absent"), F.coalesce(docs["source"], F.lit("")).alias("name")).alias("group"),
    )


def _source_plan(spark: SparkSession, totals: list, weights: Sequence[float], seed: int, shards: int) -> DataFrame:
    """Per source: size, target, words to take, blocks, and the permuted blocks at which each shard's stretch ends."""
    rows = sorted((absent, name, int(size)) for (absent, name), size in totals)
    targets = target_words([r[2] for r in rows], [weights[i % len(weights)] for i in range(len(rows))])
    words = [min(REPEATS * r[2], math.floor(t + 0.5)) for r, t in zip(rows, targets, strict=True)]
    blocks = [max(1, -(-w // BLOCK_WORDS)) for w in words]
    ends = np.cumsum(split_quotas(blocks, shards, seed), axis=1) if rows else []
    steps = [next(s for s in range(b * 5 // 8 + 1, 2 * b + 2) if math.gcd(s, b) == 1) for b in blocks]
    plan = [((r[0], r[1]), r[2], float(t), w, b, s, [int(x) for x in e]) for r, t, w, b, s, e in zip(rows, targets, words, blocks, steps, ends, strict=True)]
    return spark.createDataFrame(plan, "`group` struct<absent: boolean, name: string>, source_size long, target double, words long, blocks long, step long, ends array<long>")


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = SEED, shards: int = SHARDS) -> DataFrame:
    """`docs` with size, source_size, target and taken in words, and `copies`, one entry per copy in the mix.

    A copy has its number, the words taken of it, its shard and its block's
    position there. A source's last copy is cut so that the words taken equal
    its target, rounded. No document is taken more than twice. A missing source
    is a source of its own, the last; missing and empty texts have no words and
    are never taken. The weights list the sources, so what the driver holds is
    one row per source. Input columns named like a result are replaced.
    """
    spark = docs.sparkSession
    narrow = checkpoint_table(spark, _sized(docs).select("group", "size", "draw"))
    sources = _source_plan(spark, narrow.groupBy("group").agg(F.sum("size")).collect(), weights, seed, shards)
    bits = max(0, (narrow.count() // ROWS_PER_STRETCH).bit_length())
    stretch: Column = F.shiftrightunsigned("draw", 64 - bits) if bits else F.lit(0).cast("long")
    lengths = narrow.groupBy("group", stretch.alias("stretch")).agg(F.sum("size").alias("words_here"))
    earlier = Window.partitionBy("group").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = lengths.select("group", "stretch", F.coalesce(F.sum("words_here").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("group", "stretch").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    laid = (
        _sized(docs)
        .withColumn("stretch", stretch)
        .withColumn("at", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts, ["group", "stretch"])
        .join(F.broadcast(sources), "group")
        .withColumn("at", F.col("at") + F.col("start"))
    )

    def copy(number: int) -> Column:
        at = F.col("at") + number * F.col("source_size")
        block = F.floor(at / BLOCK_WORDS)
        permuted = (block * F.col("step") + seed) % F.col("blocks")
        return F.struct(
            F.lit(number).alias("number"),
            F.greatest(F.lit(0).cast("long"), F.least("size", F.col("words") - at)).alias("words"),
            F.size(F.filter("ends", lambda end: end <= permuted)).alias("shard"),
            F.xxhash64("group", block, F.lit(seed)).alias("position"),
        )

    copies = F.filter(F.array(*[copy(k) for k in range(REPEATS)]), lambda c: c["words"] > 0)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return laid.withColumn("copies", copies).withColumn("taken", taken).drop("group", "stretch", "draw", "at", "start", "words", "blocks", "step", "ends")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = SEED, shards: int = SHARDS) -> DataFrame:
    """The mix itself: the columns of `docs`, a row per copy, shuffled into shards and ordered at random there.

    A copy that is cut keeps its text up to the last word taken.
    """
    pieces = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.col("text").rlike(r"^[\x20\x09-\x0D]").cast("int")
    cut = F.array_join(F.slice(pieces, F.lit(1), (F.col("copy.words") + lead).cast("int")), "")
    copies = plan_mix(docs, weights, seed, shards).withColumn("copy", F.explode("copies"))
    text = F.when(F.col("copy.words") < F.col("size"), cut).otherwise(F.col("text"))
    ordered = copies.repartition("copy.shard").sortWithinPartitions("copy.shard", "copy.position", "doc_id")
    return ordered.withColumn("text", text).select(*[c for c in docs.columns])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes."""
    mix = plan_mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")
