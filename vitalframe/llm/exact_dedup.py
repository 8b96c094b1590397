"""Exact deduplication that survives very large groups of copies.

Texts are equal when they are identical after all blanks and line breaks are
deleted. A frequent-items sketch (Misra-Gries counters) names the digests that
may be frequent, an exact count verifies them, and their winners, at most
`MAX_FREQUENT` rows, are broadcast: the copies of a frequent text are resolved
where they are read. Only the rare digests are shuffled, so no task ever holds
a large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.store import checkpoint_table
from .rows import keep_rows, row_keys

#: Counters of the sketch, and so the most winners that are broadcast. A text with more than about
#: 1.4 / MAX_FREQUENT of all rows is always found.
MAX_FREQUENT = 1000
BLANKS = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without blanks; a missing text counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, ""), 256))


def _frequent_winners(keyed: DataFrame) -> DataFrame:
    """The row that stays and the group size, for each digest that is frequent enough to crowd a partition."""
    sketch = F.expr(f"approx_top_k(short, {MAX_FREQUENT}, {MAX_FREQUENT})")
    suspects = keyed.select(F.xxhash64("digest").alias("short")).agg(sketch.alias("top")).select(F.explode("top.item").alias("short"))
    rows = keyed.count()
    return (
        keyed.join(F.broadcast(suspects), F.xxhash64(keyed["digest"]) == suspects["short"])
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.min(F.struct((-F.col("points")).alias("a"), F.col("doc_id").isNull().alias("b"), "doc_id", "row")).alias("first"))
        .filter(F.col("group_size") > rows / MAX_FREQUENT)
        .select("digest", "group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"))
    )


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, keep_id, group_size, kept, text_sha256 and the row's keys.

    Of equal texts the longest original stays (in code points), then the one
    with the smallest doc_id; ids that are missing come last. Exactly one row
    of a group is kept, also where whole rows repeat. Missing texts equal empty
    ones. Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(docs["text"], F.lit(""))
    keyed = checkpoint_table(
        spark,
        docs.select(docs["doc_id"], *row_keys(docs), text_digest(docs["text"]).alias("digest"), F.char_length(text).alias("points")).withColumn("row", F.monotonically_increasing_id()),
    )
    winners = checkpoint_table(spark, _frequent_winners(keyed))
    frequent = keyed.join(F.broadcast(winners), "digest").withColumn("kept", F.col("row") == F.col("keep_row"))
    group = Window.partitionBy("digest")
    best_first = group.orderBy(F.desc("points"), F.asc_nulls_last("doc_id"), "row")
    rare = (
        keyed.join(F.broadcast(winners), "digest", "left_anti")
        .withColumn("place", F.row_number().over(best_first))
        .withColumn("keep_id", F.first("doc_id").over(best_first))
        .withColumn("group_size", F.count("*").over(group))
        .withColumn("kept", F.col("place") == 1)
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"), "id_key", "text_key"]
    return rare.select(columns).unionByName(frequent.select(columns))


def drop_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one row left of each group of equal texts, chosen as in `copy_groups`."""
    return keep_rows(docs, copy_groups(docs).filter("kept"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of one another, and which of them stays."""
    return copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("id_key", "text_key")
