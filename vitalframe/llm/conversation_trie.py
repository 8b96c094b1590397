"""The prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

A node is a distinct sequence of first turns. Every prefix of a conversation has
a 128-bit digest. A count-min sketch of all digests proves most prefixes to
belong to one conversation only; these tails become nodes where they are read.
Only prefixes that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import checkpoint_table
from .rows import join_crowded

#: Cells in each of the sketch's two rows. A cell is one bit, so the sketch that is broadcast takes 16 MB at any input
#: size. With more prefixes than cells fewer are proved unique, which costs time and changes no result.
CELLS = 1 << 26
BITMAP_CELLS = 32768
#: A node with more than this share of all prefixes is broadcast, so there are fewer than 1 / HOT_SHARE such nodes.
HOT_SHARE = 1e-4
#: Ids joined into one row before the rows of a node meet.
IDS_PER_PIECE = 4096


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth: the digest (a, b) of its first `depth` turns, and the last one's size.

    Each conversation has a row of depth 0. A running exclusive or over hashes
    of position and content makes the digest, so a long conversation is a
    stream to its task.
    """
    content = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    each = turns.select("conv_id", F.lit(1).alias("is_turn"), "turn", F.xxhash64(F.lit(1), *content).alias("x"), F.xxhash64(F.lit(2), *content).alias("y"), F.octet_length(content[1]).cast("long").alias("size"))
    nothing = F.lit(0).cast("long")
    roots = conversations.select("conv_id").distinct().select("conv_id", F.lit(0).alias("is_turn"), F.lit(None).cast(each.schema["turn"].dataType).alias("turn"), nothing.alias("x"), nothing.alias("y"), nothing.alias("size"))
    in_order = Window.partitionBy("conv_id").orderBy("is_turn", F.asc_nulls_first("turn"), "x", "y")
    placed = roots.unionByName(each).withColumn("depth", F.row_number().over(in_order).cast("long") - 1)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)

    def digest(part: str) -> Column:
        return F.bit_xor(F.when(F.col("depth") > 0, F.xxhash64("depth", part)).otherwise(0)).over(so_far)

    return placed.select("conv_id", "depth", digest("x").alias("a"), digest("y").alias("b"), "size", F.lead("depth").over(in_order).isNull().alias("is_last"))


def _screened(prefixes: DataFrame) -> DataFrame:
    """`prefixes` with may_share: false where the sketch counts one occurrence, which proves that there is only one."""
    cells = prefixes.select(F.explode(F.array(F.pmod("a", F.lit(CELLS)), F.pmod("b", F.lit(CELLS)) + CELLS)).alias("cell"))
    counted_more = cells.groupBy("cell").count().filter("count > 1").select(F.expr(f"cell div {BITMAP_CELLS}").alias("part"), (F.col("cell") % BITMAP_CELLS).alias("bit"))
    bitmaps = checkpoint_table(prefixes.sparkSession, counted_more.repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    for row, part in enumerate("ab"):
        cell = F.pmod(part, F.lit(CELLS)) + row * CELLS
        prefixes = prefixes.withColumn(f"cell_{part}", cell).join(F.broadcast(bitmaps.toDF(f"part_{part}", f"bits_{part}")), F.expr(f"cell_{part} div {BITMAP_CELLS} = part_{part}"), "left")
    is_set = "coalesce(shiftright(int(conv(hex(substring(bits_{0}, int(cell_{0} % {1} div 8) + 1, 1)), 16, 10)), int(cell_{0} % 8)) & 1, 0) = 1"
    return prefixes.withColumn("may_share", F.expr(f"{is_set.format('a', BITMAP_CELLS)} and {is_set.format('b', BITMAP_CELLS)}")).drop("cell_a", "cell_b", "part_a", "part_b", "bits_a", "bits_b")


def _with_members(prefixes: DataFrame) -> DataFrame:
    """`prefixes` with their node's smallest member, first, its number of members, n, and of those that end there, n_ends."""
    shared = prefixes.filter("may_share")
    nodes = checkpoint_table(prefixes.sparkSession, shared.groupBy("a", "b").agg(F.min("conv_id").alias("first"), F.count("*").alias("n"), F.count_if("is_last").alias("n_ends")))
    rows = nodes.agg(F.sum("n")).first()[0] or 0
    alone = prefixes.filter("not may_share").select("*", F.col("conv_id").alias("first"), F.lit(1).cast("long").alias("n"), F.col("is_last").cast("long").alias("n_ends"))
    return alone.unionByName(join_crowded(shared, nodes, ["a", "b"], F.col("n") > rows * HOT_SHARE))


def _end_digests(ends: DataFrame) -> DataFrame:
    """a, b and the SHA-256 of the comma-joined conv_ids, in ascending order, of each node in `ends`.

    Ids are first joined to pieces within evenly cut ranges; the pieces of a
    node then pass through one hash, as a stream. So a node at which very many
    conversations end makes few rows and is never held as a whole.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, ids = [], []
        for node, members in groupby(rows(batches), key=lambda r: r[:2]):
            for _, group in groupby(enumerate(members), key=lambda m: m[0] // IDS_PER_PIECE):
                ids = ["" if m[2] is None else str(m[2]) for _, m in group]
                made.append((*node, ids[0], ",".join(ids)))
                if len(made) >= 1000 or len(ids) == IDS_PER_PIECE:
                    yield packed(made, ("a", "b", "start", "ids"))
                    made = []
        if made:
            yield packed(made, ("a", "b", "start", "ids"))

    def packed(made: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), *[pa.string()] * (len(names) - 2)]
        return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*made, strict=True), kinds, strict=True)], list(names))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = []
        for node, pieces in groupby(rows(batches), key=lambda r: r[:2]):
            whole = hashlib.sha256()
            for number, piece in enumerate(pieces):
                whole.update(b"," * (number > 0) + piece[2].encode())
            made.append((*node, whole.hexdigest()))
            if len(made) >= 10_000:
                yield packed(made, ("a", "b", "ends_sha256"))
                made = []
        if made:
            yield packed(made, ("a", "b", "ends_sha256"))

    kind = ends.schema["conv_id"].dataType.simpleString()
    in_order = ["a", "b", F.asc_nulls_last("conv_id")]
    pieces = ends.select("a", "b", "conv_id").repartitionByRange(*in_order).sortWithinPartitions(*in_order).mapInArrow(join, "a long, b long, start string, ids string")
    pieces = pieces.withColumn("start", F.expr(f"try_cast(start AS {kind})"))
    return pieces.repartition("a", "b").sortWithinPartitions("a", "b", F.asc_nulls_last("start")).select("a", "b", "ids").mapInArrow(digest, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over `turns` (conv_id, turn, role, text).

    conv_id: the node's smallest member; depth; parent_conv_id: its parent's
    conv_id, null for the root; n_convs: conversations that start with it;
    n_children; n_leaves: nodes without children in its subtree, itself
    included; saved_tokens: the bytes of text that the subtree saves by holding
    each turn once, over all members but one of each node; ends_sha256: SHA-256
    of the comma-joined ids of conversations that end here, ascending.

    Turns are ordered by `turn`, missing ones first, and where that is equal by
    a hash of their content. Missing roles and texts are empty; repeated rows
    are turns of their own. `conversations` names conversations that may have
    no turns; they end at the root. Rows without conv_id are one conversation,
    which comes last. No conversations, no nodes. Other columns are ignored.
    """
    spark = turns.sparkSession
    prefixes = checkpoint_table(spark, conversation_prefixes(turns, turns if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))))
    members = _with_members(checkpoint_table(spark, _screened(prefixes)))
    in_order = Window.partitionBy("conv_id").orderBy("depth")
    from_here = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    # Each node counts for its first member only; what the others repeat is saved.
    is_first = F.col("first").eqNullSafe(F.col("conv_id"))
    steps = members.select(
        *("conv_id", "depth", "a", "b", "first", "n", "is_last"),
        F.lag("first").over(in_order).alias("parent"),
        F.coalesce(F.lead(is_first.cast("long")).over(in_order), F.lit(0)).alias("child"),
        F.sum(F.when(is_first, 0).otherwise(F.col("size"))).over(from_here).alias("saved"),
        F.max(is_first & F.col("is_last") & (F.col("n") == F.col("n_ends"))).over(from_here).cast("long").alias("leaf"),
    )
    steps = checkpoint_table(spark, steps)
    facts = [F.col("parent").alias("parent_conv_id"), F.col("n").alias("n_convs"), F.col("child").alias("n_children"), F.col("leaf").alias("n_leaves"), F.col("saved").alias("saved_tokens")]
    own_end = F.sha2(F.when(F.col("is_last"), F.coalesce(F.col("conv_id").cast("string"), F.lit(""))).otherwise(""), 256)
    alone = steps.filter("n = 1").select("conv_id", "depth", *facts, own_end.alias("ends_sha256"))
    several = steps.filter("n > 1")
    sums = [F.first("parent").alias("parent_conv_id"), F.first("n").alias("n_convs"), F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens")]
    nodes = several.groupBy("a", "b").agg(F.first("first").alias("conv_id"), F.first("depth").alias("depth"), *sums)
    nodes = nodes.join(_end_digests(several.filter("is_last")), ["a", "b"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    return alone.unionByName(nodes.drop("a", "b"))
