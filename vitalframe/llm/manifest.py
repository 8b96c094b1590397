"""A Merkle manifest of a dataset, which proves for each document whether it still is what was published.

Every document is hashed into a leaf. Per language, runs of FAN_OUT neighbours
are hashed together, level by level, up to one root per language, and those in
the same way up to the root of the dataset. The levels are stored as rows that
name their parent. A recursive query then climbs from every leaf, taking up the
siblings on its way and folding the present hash of the document into theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.keys import dense_index
from ..sources.store import checkpoint_table

FAN_OUT = 8
#: The tree over the roots of the languages, and the height at which it starts, above all others.
TOP_TREE, TOP_HEIGHT, HEIGHTS = 0, 100, 128
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Most runs of the uppermost levels that are broadcast to the climb, about 300 bytes each. Lower levels, where no run has
#: many leaves below it, are joined by a shuffle.
CROWN_RUNS = 1 << 16
#: The climb returns a row per document and level, more than Spark allows a recursive query by default.
ROW_LIMIT_KEY = "spark.sql.cteRecursionRowLimit"


@dataclass
class Manifest:
    """leaves: doc_id, leaf, subroot, parent and slot; runs: node, parent, slot and children, their hashes end to end; root."""

    leaves: DataFrame
    runs: DataFrame
    root: str


def leaf_hash(docs: DataFrame) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its value, or a dash where it is missing."""
    texts = [docs[c].cast("string") for c in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _link(height: int) -> list[Column]:
    """node, parent and slot of each node at `height`; the root of a language continues in the tree above.

    A node is named by the first leaf below it and its height.
    """
    span = FAN_OUT ** (height % TOP_HEIGHT)
    within = f"(tree + place div {FAN_OUT} * {FAN_OUT * span}) * {HEIGHTS} + {height + 1}"
    above = f"IF(tree = {TOP_TREE}, NULL, rank div {FAN_OUT} * {FAN_OUT} * {HEIGHTS} + {TOP_HEIGHT + 1})"
    return [
        F.expr(f"(tree + place * {span}) * {HEIGHTS} + {height}").alias("node"),
        F.expr(f"IF(size = 1, {above}, {within})").alias("parent"),
        F.expr(f"int(IF(size = 1, rank, place) % {FAN_OUT})").alias("slot"),
    ]


def _levels(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of runs above `nodes`, and the root of each of their trees.

    Nodes have tree, rank (of the tree among all), size (nodes of the tree at
    this level), place and hash.
    """
    of_tree = ["tree", "rank", "size", "place", "hash"]
    levels, roots = [], nodes.filter("size = 1").select(of_tree)
    while True:
        height += 1
        in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "hash"))), lambda child: child["hash"])
        runs = nodes.filter("size > 1").groupBy("tree", "rank", F.expr(f"(size + {FAN_OUT - 1}) div {FAN_OUT}").alias("size"), F.expr(f"place div {FAN_OUT}").alias("place")).agg(F.array_join(in_order, "").alias("text"))
        nodes = checkpoint_table(nodes.sparkSession, runs.select("tree", "rank", "size", "place", F.sha2("text", 256).alias("hash"), F.unhex("text").alias("children"), *_link(height)))
        if nodes.isEmpty():
            return levels, roots
        levels.append(nodes)
        roots = roots.unionByName(nodes.filter("size = 1").select(of_tree))


def build_manifest(docs: DataFrame) -> Manifest:
    """The manifest of `docs`, which has the columns FIELDS.

    Within a language, missing ones being one of their own, documents follow
    their ids; missing ids come first and repeated ones follow their hashes.
    Languages follow their UTF-8 bytes. Other columns do not count. Without
    documents the root is the hash of nothing.
    """
    spark = docs.sparkSession
    hashed = docs.select("doc_id", "lang", leaf_hash(docs).alias("hash"))
    leaves = dense_index(hashed, [F.asc_nulls_first("lang"), F.asc_nulls_first("doc_id"), F.asc("hash")], "at")
    # A tree is named by the place of its first leaf among all. The table of trees is written to have a known size.
    trees = dense_index(leaves.groupBy("lang").agg(F.min("at").alias("tree"), F.count("*").alias("size")), [F.asc("tree")], "rank")
    trees = checkpoint_table(spark, trees.withColumn("rank", F.col("rank") - 1))
    leaves = leaves.join(trees.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of"))).withColumn("place", F.col("at") - F.col("tree"))
    levels, subroots = _levels(leaves, 0)
    subroots = checkpoint_table(spark, subroots)
    top = subroots.select(F.lit(TOP_TREE).cast("long").alias("tree"), F.lit(0).cast("long").alias("rank"), F.lit(trees.count()).cast("long").alias("size"), F.col("rank").alias("place"), "hash")
    upper, roots = _levels(top, TOP_HEIGHT)
    kept = ["node", "parent", "slot", "children"]
    runs = spark.createDataFrame([], "node long, parent long, slot int, children binary")
    for level in [*levels, *upper]:
        runs = runs.unionByName(level.select(kept))
    placed = leaves.select("doc_id", F.col("hash").alias("leaf"), "tree", *_link(0)).join(subroots.select("tree", F.col("hash").alias("subroot")), "tree")
    root = roots.select("hash").unionByName(spark.range(1).select(F.sha2(F.lit(""), 256).alias("hash"))).first()["hash"]
    return Manifest(checkpoint_table(spark, placed.select("doc_id", "leaf", "subroot", "parent", "slot")), checkpoint_table(spark, runs), root)


@contextmanager
def _unlimited_rows(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(ROW_LIMIT_KEY, None)
    spark.conf.set(ROW_LIMIT_KEY, "-1")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(ROW_LIMIT_KEY)
        else:
            spark.conf.set(ROW_LIMIT_KEY, before)


def _climb(start: DataFrame, runs: DataFrame) -> DataFrame:
    """`start` (row, height, parent, slot, folded, siblings) and one more such row for each run of `runs` above it."""
    return start.sparkSession.sql(
        """
        WITH RECURSIVE climb AS (
            SELECT row, height, parent, slot, folded, siblings FROM {start}
            UNION ALL
            SELECT c.row, r.node % {heights}, r.parent, r.slot,
                unhex(sha2(lower(hex(concat(substring(r.children, 1, 32 * c.slot), c.folded, substring(r.children, 32 * c.slot + 33)))), 256)),
                concat(substring(r.children, 1, 32 * c.slot), substring(r.children, 32 * c.slot + 33))
            FROM climb c JOIN {runs} r ON c.parent = r.node
        )
        SELECT * FROM climb
        """,
        start=start,
        runs=runs,
        heights=HEIGHTS,
    )


def verify(manifest: Manifest, docs: DataFrame, crown_runs: int = CROWN_RUNS) -> DataFrame:
    """Per document of the manifest: doc_id, leaf, subroot, root, proof_sha256, folded_root and verified.

    `docs` holds the documents as they are now. folded_root is the root that a
    document's present hash gives with the siblings in the manifest; verified
    tells whether it is the manifest's root. proof_sha256 is the hash of these
    siblings, from the leaf up. A document that `docs` lacks has no folded_root
    and is not verified. Rows that share an id are compared in the order of
    their hashes.
    """
    spark = docs.sparkSession
    leaves = manifest.leaves.withColumn("row", F.monotonically_increasing_id())
    leaves = checkpoint_table(spark, _numbered(leaves, "leaf"))
    now = _numbered(docs.select("doc_id", leaf_hash(docs).alias("now")), "now")
    same = leaves["doc_id"].eqNullSafe(now["doc_id"]) & (leaves["copy"] == now["copy"])
    start = leaves.join(now.select("doc_id", "copy", "now"), same, "left")
    nothing = F.lit(b"")
    steps = start.select("row", F.lit(0).cast("long").alias("height"), "parent", "slot", F.unhex("now").alias("folded"), nothing.alias("siblings"))
    cut, crown = 0, 0
    for height, count in manifest.runs.groupBy((F.col("node") % HEIGHTS).alias("height")).count().orderBy(F.desc("height")).collect():
        crown += count
        if crown > crown_runs:
            cut = height
            break
    low = F.col("node") % HEIGHTS <= cut
    with _unlimited_rows(spark):
        if cut:
            below = checkpoint_table(spark, _climb(steps, manifest.runs.filter(low)))
            at_crown = F.coalesce(F.col("parent") % HEIGHTS > cut, F.lit(False))
            steps = below.filter(~at_crown).unionByName(_climb(below.filter(at_crown), F.broadcast(manifest.runs.filter(~low))))
        else:
            steps = _climb(steps, F.broadcast(manifest.runs))
        in_order = F.array_sort(F.collect_list(F.struct("height", "siblings")))
        proof = F.sha2(F.lower(F.hex(F.aggregate(in_order, nothing, lambda total, step: F.concat(total, step["siblings"])))), 256)
        climbed = checkpoint_table(spark, steps.groupBy("row").agg(proof.alias("proof_sha256"), F.lower(F.hex(F.max_by("folded", "height"))).alias("folded_root")))
    root = F.lit(manifest.root)
    verified = F.coalesce(F.col("folded_root") == root, F.lit(False))
    return leaves.join(climbed, "row").select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", verified.alias("verified"))


def _numbered(rows: DataFrame, order: str) -> DataFrame:
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy(order)))
