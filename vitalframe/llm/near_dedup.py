"""Near-duplicate documents by order MinHash, verified by alignment.

A document is its sequence of word shingles, each labelled with how often it
has occurred before, so that repetition counts. For every hash function the
document's smallest labelled shingles are taken and kept in text order: two
documents agree on such a sketch only if they share these shingles and have
them in the same order, which follows edit similarity. Documents that agree on
a sketch are candidates; a banded alignment of their shingles decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, ByteType, LongType, StructField, StructType

from ..sources.store import checkpoint_table, temporary_tables
from . import words
from .components import connected_components
from .rows import keep_rows, row_keys

SHINGLE_WORDS, LEAST_SIMILARITY = 5, 0.8
#: Sketches per document, and shingles in each. A pair at the least similarity shares a sketch with probability
#: 1 - (1 - 0.8 ** 3) ** 16 = 0.99999.
SKETCHES, SHINGLES_EACH = 16, 3
#: All texts of a bucket are compared with one of them. Where that leaves texts unconnected, a bucket of at most
#: SMALL_BUCKET different texts is compared pair by pair; in a larger one every text is first compared with CENTRES
#: others, which connects most of a family cheaply, and what is still apart is matched exactly by rare shingles.
SMALL_BUCKET, CENTRES = 24, 8
#: Bins that count shingles by hash to tell rare from common ones. Any count gives the same pairs; more bins save work.
RARITY_BINS = 1 << 20
#: Bins of a text's profile, which counts its shingles by hash; a bin stops at 127.
PROFILE_BINS = 128
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
U64 = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all words, and each text's offset in them.

    Case and the punctuation around a word do not count; a word that is
    punctuation alone stays as it is.
    """
    codes, distinct, offsets = words.split_words(texts)
    trimmed = pc.utf8_trim(pc.utf8_lower(distinct), characters=PUNCTUATION)
    plain = pc.if_else(pc.equal(pc.binary_length(trimmed), 0), distinct, trimmed)
    hashes = (pd.util.hash_array(plain.to_numpy(zero_copy_only=False), categorize=False) >> U64(32)).astype(np.uint32)
    return hashes[codes] if len(codes) else np.zeros(0, np.uint32), offsets


def shingle_hashes(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of SHINGLE_WORDS words, and each text's offset in them; a shorter text is one shingle."""
    n = np.diff(offsets)
    sizes = np.where(n > 0, np.maximum(n, SHINGLE_WORDS), 0)
    starts = np.cumsum(sizes) - sizes
    padded = np.zeros(int(sizes.sum()), U64)
    padded[words.gather(starts, n)] = flat
    counts = np.where(n > 0, sizes - SHINGLE_WORDS + 1, 0)
    at, out = words.gather(starts, counts), np.zeros(int(counts.sum()), U64)
    for k in range(SHINGLE_WORDS):
        out = _mix(out + padded[at + k] + U64(k + 1))
    return out, np.concatenate([[0], np.cumsum(counts)])


def label_repeats(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashes of shingles together with how often each has occurred before in its text."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((shingles, owner))
    new = np.ones(len(order), bool)
    new[1:] = (shingles[order][1:] != shingles[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    first = np.flatnonzero(new)
    occurrence = np.empty(len(order), U64)
    occurrence[order] = (np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))).astype(U64)
    return _mix(shingles + occurrence * U64(0x9E3779B97F4A7C15))


def order_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SKETCHES numbers per text; a text without words has zeros."""
    rows, n = len(offsets) - 1, np.diff(offsets)
    out = np.zeros((rows, SKETCHES), np.int64)
    full = np.flatnonzero(n)
    if not len(full):
        return out
    n, starts = n[full], offsets[:-1][full]
    owner, labelled = np.repeat(np.arange(len(full)), n), label_repeats(shingles, offsets)
    largest = U64(0xFFFFFFFFFFFFFFFF)
    for s in range(SKETCHES):
        values = (labelled ^ U64(0x5851F42D4C957F2D * (s + 1) % 2**64)) * U64(0xD6E8FEB86659FD93)
        values ^= values >> U64(29)
        places = np.full((SHINGLES_EACH, len(full)), len(labelled))
        for k in range(SHINGLES_EACH):
            hit = np.flatnonzero((values == np.repeat(np.minimum.reduceat(values, starts), n)) & (values != largest))
            places[k, owner[hit]] = hit
            values[hit] = largest
        places.sort(axis=0)
        key, padded = np.full(len(full), s + 1, U64), np.append(shingles, U64(0))
        for k in range(SHINGLES_EACH):
            key = _mix(key + padded[places[k]])
        out[full, s] = key.view(np.int64)
    return out


def profiles(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """PROFILE_BINS counts per text, end to end."""
    rows = len(offsets) - 1
    bins = np.repeat(np.arange(rows), np.diff(offsets)) * PROFILE_BINS + (shingles % U64(PROFILE_BINS)).astype(np.int64)
    return np.minimum(np.bincount(bins, minlength=rows * PROFILE_BINS), 127).astype(np.int8)


def may_be_similar(one: Column, other: Column) -> Column:
    """False only where the profiles prove a pair too different: each odd shingle changes one bin by one at most."""
    apart = F.aggregate(F.zip_with(one["profile"], other["profile"], lambda x, y: F.abs(x.cast("int") - y.cast("int"))), F.lit(0), lambda total, x: total + x)
    return apart <= (one["size"] + other["size"]) * ((1 - LEAST_SIMILARITY) / (1 + LEAST_SIMILARITY)) + 1e-9


def alignment_similarity(a: list[int], b: list[int], least: float = LEAST_SIMILARITY) -> float:
    """Shingles that align in order, as a share of all in either text; 0 where that is below `least`.

    The alignment stays in the band that a pair of the least similarity cannot
    leave. A row of the band is one integer, whose bits are advanced together.
    """
    most_odd = int((len(a) + len(b)) * (1 - least) / (1 + least) + 1e-9)
    in_a, in_b = set(a), set(b)
    if len(a) + len(b) - 2 * min(sum(s in in_b for s in a), sum(s in in_a for s in b)) > most_odd:
        return 0.0
    places: dict[int, int] = {}
    for i, shingle in enumerate(a):
        places[shingle] = places.get(shingle, 0) | 1 << i
    every, band = (1 << len(a)) - 1, (1 << 2 * most_odd + 1) - 1
    free = every
    for j, shingle in enumerate(b):
        near = band << j - most_odd if j > most_odd else band >> most_odd - j
        match = free & places.get(shingle, 0) & near
        free = (free + match | free - match) & every
    aligned = len(a) - free.bit_count()
    similarity = aligned / (len(a) + len(b) - aligned)
    return similarity if similarity >= least - 1e-12 else 0.0


def _sketched(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, keys, a digest of its words, their hashes, the sketches, the number of shingles and the profile."""

    kept = ["doc_id", "id_key", "text_key"]
    fields = [StructField("digest", BinaryType()), StructField("words", BinaryType()), StructField("sketches", ArrayType(LongType()))]
    fields += [StructField("size", LongType()), StructField("profile", ArrayType(ByteType()))]

    def lists(flat: np.ndarray, each: int) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, each, dtype=np.int32)), pa.array(flat))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            flat, offsets = word_hashes(batch.column("text"))
            shingles = shingle_hashes(flat, offsets)
            each = [flat[i:j].tobytes() for i, j in zip(offsets[:-1], offsets[1:], strict=True)]
            digests = [hashlib.blake2b(w, digest_size=16).digest() for w in each]
            made = [pa.array(digests, pa.binary()), pa.array(each, pa.binary()), lists(order_sketches(*shingles).ravel(), SKETCHES)]
            made += [pa.array(np.diff(shingles[1]), pa.int64()), lists(profiles(*shingles), PROFILE_BINS)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made], [*kept, *(field.name for field in fields)])

    source = docs.select("doc_id", *row_keys(docs), "text")
    return source.mapInArrow(run, StructType([*(source.schema[c] for c in kept), *fields]))


def _shingles_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of texts given as the bytes of their word hashes, and each text's offset in them."""
    data = [w.as_py() for w in column]
    return shingle_hashes(np.frombuffer(b"".join(data), np.uint32), np.cumsum([0, *(len(d) // 4 for d in data)]))


def _verified(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes that are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shingles(column: pa.Array) -> list[list[int]]:
            flat, offsets = _shingles_of(column)
            return [flat[i:j].tolist() for i, j in zip(offsets[:-1], offsets[1:], strict=True)]

        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                alike = [alignment_similarity(x, y) > 0 for x, y in zip(shingles(batch.column("words_a")), shingles(batch.column("words_b")), strict=True)]
                yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    texts = nodes.select("node", "words")
    joined = pairs.join(texts.toDF("a", "words_a"), "a").join(texts.toDF("b", "words_b"), "b")
    return joined.select("a", "b", "words_a", "words_b").mapInArrow(run, "a long, b long")


def _first_centre() -> Column:
    """The node that its whole bucket is compared with: one that the other buckets of its family tend to share."""
    return F.min_by("node", F.xxhash64("node")).alias("centre")


def _ordered(node: str, other: str) -> list[Column]:
    return [F.greatest(node, other).alias("a"), F.least(node, other).alias("b")]


def centre_pairs(entries: DataFrame) -> DataFrame:
    """Pairs (a, b), a > b, of every node with the first centres of its buckets; `entries` has node and sketch."""
    buckets = entries.groupBy("sketch").agg(_first_centre(), F.count("*").alias("n")).filter("n > 1")
    return entries.join(buckets, "sketch").filter("node <> centre").select(*_ordered("node", "centre")).distinct()


def open_pairs(entries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b), a > b, that share a sketch, may be similar, are not yet connected and were not compared as `centre_pairs`.

    `entries` has node, sketch and root, the component that the node is in so far.
    """
    facts = [F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"), _first_centre()]
    buckets = entries.groupBy("sketch").agg(*facts).filter("low < high and n > 2").select("sketch", "n", "centre")
    met = entries.join(buckets, "sketch").filter("node <> centre").join(nodes.select("node", "size", "profile"), "node")
    met = checkpoint_table(entries.sparkSession, met.select("sketch", "n", F.struct("node", "root", "size", "profile").alias("one")))
    large, small = met.filter(F.col("n") > SMALL_BUCKET), met.filter(F.col("n") <= SMALL_BUCKET)
    draws = [F.min_by("one", F.xxhash64("one.node", "sketch", F.lit(k))) for k in range(CENTRES)]
    large = large.join(large.groupBy("sketch").agg(F.array_distinct(F.array(*draws)).alias("others")), "sketch")
    small = small.groupBy("sketch").agg(F.collect_list("one").alias("others")).select(F.explode("others").alias("one"), "others")
    both = large.select("one", "others").unionByName(small).select("one", F.explode("others").alias("other"))
    apart = both.filter("one.root <> other.root").filter(may_be_similar(F.col("one"), F.col("other")))
    return apart.select(*_ordered("one.node", "other.node")).distinct()


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many labelled shingles of all `texts` fall in each of RARITY_BINS; the executors add them up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                labelled = label_repeats(*_shingles_of(batch.column("words").slice(start, 500)))
                bins, each = np.unique((labelled % U64(RARITY_BINS)).astype(np.int32), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(bins), pa.array(each.astype(np.int64))], ["bin", "n"])

    summed = texts.select("words").mapInArrow(run, "bin int, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(RARITY_BINS, np.int64)
    counts[summed.column("bin").to_numpy()] = summed.column("n").to_numpy()
    return counts


def rare_shingles(texts: DataFrame) -> DataFrame:
    """The rarest shingles of each text, of which two similar texts share one at least: shingle and its place by rarity.

    `texts` has node, root, family, size and words. Similar texts share
    LEAST_SIMILARITY of either one's shingles, so the first that they share, in
    any order common to all texts, comes before that many others. With rare
    ones first, what a whole family has in common is hardly ever among them.
    """
    kept = ["node", "root", "family", "size"]
    counts = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                shingles, offsets = _shingles_of(batch.column("words"))
                labelled, n = label_repeats(shingles, offsets), np.diff(offsets)
                owner, seen = np.repeat(np.arange(len(n)), n), counts.value[(labelled % U64(RARITY_BINS)).astype(np.int64)]
                order = np.lexsort((labelled, seen, owner))
                place = np.arange(len(order)) - np.repeat(offsets[:-1], n)
                # A shingle that was counted once is in no other text.
                use = (place <= np.repeat(n * (1 - LEAST_SIMILARITY) + 1e-6, n)) & (seen[order] > 1)
                rows = batch.select(kept).take(pa.array(owner[use]))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(labelled[order][use].view(np.int64)), pa.array(place[use])], [*kept, "shingle", "place"])

    return texts.select(*kept, "words").mapInArrow(run, ", ".join(f"{c} long" for c in [*kept, "shingle", "place"]))


def crowded_pairs(entries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b), a > b, that are not yet connected and may be similar: all of those in buckets of over SMALL_BUCKET texts.

    `entries` is as for `open_pairs`. Two texts meet at a rare shingle that both
    have, if enough shingles follow it in both. Texts of the largest component
    at a shingle only meet those outside it, so a family that is connected but
    for a few texts makes no more pairs than these few need.
    """
    spark = entries.sparkSession
    buckets = entries.groupBy("sketch").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    crowded = entries.join(buckets.filter(f"low < high and n > {SMALL_BUCKET}").select("sketch"), "sketch").select("node", "root").distinct()
    crowded = checkpoint_table(spark, crowded)
    families = crowded.groupBy("root").agg(F.count("*").alias("family"))
    texts = checkpoint_table(spark, crowded.join(families, "root").join(nodes.select("node", "size", "words"), "node"))
    rare = checkpoint_table(spark, rare_shingles(texts))
    shared = rare.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max(F.struct("family", "root"))["root"].alias("main"))
    met = rare.join(shared.filter("low < high").select("shingle", "main"), "shingle").withColumn("outside", F.col("root") != F.col("main"))
    met = met.join(nodes.select("node", "profile"), "node")
    text = F.struct("size", "node", "root", "place", "profile")
    overlap = LEAST_SIMILARITY / (1 + LEAST_SIMILARITY)
    # The shorter text of a similar pair has the shingle among still fewer.
    shorter = met.filter(F.col("place") <= F.col("size") * (1 - 2 * overlap) + 1e-6).select("shingle", (~F.col("outside")).alias("outsiders"), text.alias("one"))
    longer = met.select("shingle", F.explode(F.when(F.col("outside"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))).alias("outsiders"), text.alias("other"))
    follow = F.least(F.col("one.size") - F.col("one.place"), F.col("other.size") - F.col("other.place"))
    enough = follow >= (F.col("one.size") + F.col("other.size")) * overlap - 1e-6
    in_order = (F.col("one.size") < F.col("other.size")) | ((F.col("one.size") == F.col("other.size")) & (F.col("one.node") < F.col("other.node")))
    same = (F.col("s.shingle") == F.col("l.shingle")) & (F.col("s.outsiders") == F.col("l.outsiders"))
    # Profiles are compared where texts meet, so that unlike pairs are never made.
    alike = in_order & enough & may_be_similar(F.col("one"), F.col("other"))
    pairs = shorter.alias("s").join(longer.alias("l"), same & (F.col("one.root") != F.col("other.root")) & alike)
    return pairs.select(*_ordered("one.node", "other.node")).distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, group_id, group_size, kept and the row's keys.

    Documents are linked when at least LEAST_SIMILARITY of their shingles of
    SHINGLE_WORDS words align in order, and a group is all that links connect;
    its id is its smallest doc_id, and that row is kept (missing ids come last).
    Equal word sequences are one node of the graph, so copies make no pairs.
    Texts without words, missing ones too, are equal. Other columns are ignored.
    """
    spark = docs.sparkSession
    with temporary_tables(spark) as outlast:
        written = checkpoint_table(spark, _sketched(docs))
        distinct = written.select("digest", "words", "sketches", "size", "profile").dropDuplicates(["digest"])
        nodes = checkpoint_table(spark, distinct.withColumn("node", F.monotonically_increasing_id()))
        entries = nodes.filter(F.length("words") > 0).select("node", F.explode("sketches").alias("sketch"))
        near = checkpoint_table(spark, _verified(checkpoint_table(spark, centre_pairs(entries)), nodes))
        roots = connected_components(near)
        for further_pairs in (open_pairs, crowded_pairs):
            so_far = entries.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
            links = _verified(checkpoint_table(spark, further_pairs(so_far, nodes)), nodes)
            roots = connected_components(roots.toDF("a", "b").unionByName(links))
        grouped = nodes.select("digest", "node").join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("root"))
        members = checkpoint_table(spark, written.select("doc_id", "id_key", "text_key", "digest").join(grouped, "digest").withColumn("row", F.monotonically_increasing_id()))
        first = F.min(F.struct(F.col("doc_id").isNull().alias("absent"), "doc_id", "row")).alias("first")
        groups = members.groupBy("root").agg(first, F.count("*").alias("group_size"))
        return outlast(members.join(groups, "root").select("doc_id", F.col("first.doc_id").alias("group_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "id_key", "text_key"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one document left of each group of near-duplicates."""
    return keep_rows(docs, near_duplicate_groups(docs).filter("kept"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are nearly the same, as groups."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("id_key", "text_key")
