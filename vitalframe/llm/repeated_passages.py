"""Removing passages that occur more than once, exactly, byte by byte.

A byte goes if a string of `length` bytes covers it that also starts anywhere
else. Every such string is filed under the smallest hash among its 32-byte
parts, so equal strings meet in one group, and only groups with two or more
pieces are looked at. Their texts are sorted into a Burrows-Wheeler transform.
Breadth-first backward extension then finds the common prefixes of neighbouring
suffixes in order of their length, and stops at `length`: neighbours that no
step has told apart by then share a string to remove.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import checkpoint_table, temporary_tables
from . import words
from .rows import join_crowded, row_keys

LENGTH, PART = 400, 32
#: Bytes that are sorted at a time. Groups with more different text are compared by the hashes of their strings.
BLOCK_BYTES = 1 << 20
#: Texts are cut into pieces by blocks of half of 2 ** POSITION_BITS bytes.
POSITION_BITS = 24
#: A piece with more than this share of all occurrences is broadcast, so there are fewer than 1 / CROWDED_SHARE of them.
CROWDED_SHARE = 1e-4
U64 = np.uint64
RANGES = "array<struct<start:int,end:int>>"


def _part_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the PART bytes from each position on, by joining ever longer neighbours."""
    out, size = data.astype(U64) + U64(1), 1
    while size < PART:
        joined = out[:-size] * U64(0x9E3779B97F4A7C15 + 2 * size) + out[size:]
        out, size = joined ^ (joined >> U64(29)), 2 * size
    return out * U64(0xD6E8FEB86659FD93)


def _smallest(values: np.ndarray, window: int) -> np.ndarray:
    """The smallest of each `window` values in a row."""
    size = 1
    while 2 * size <= window:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = window - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def pieces(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups, starts and ends of the pieces of a text; each string of `length` bytes lies in one of them.

    A piece holds the strings that share one occurrence of their smallest part,
    so equal strings always lie in different pieces of the same group.
    """
    groups, starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for begin in range(0, len(data) - length + 1, 1 << POSITION_BITS - 1):
        hashes = _part_hashes(data[begin : begin + (1 << POSITION_BITS - 1) + length - 1])
        low = U64((1 << POSITION_BITS) - 1)
        # The position in the low bits tells occurrences apart and prefers the first.
        least = _smallest(hashes & ~low | np.arange(len(hashes), dtype=U64), length - PART + 1)
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        groups.append(hashes[(least[first] & low).astype(np.int64)].view(np.int64))
        starts.append(begin + first)
        ends.append(begin + np.append(first[1:], len(least)) + length - 1)
    return np.concatenate(groups), np.concatenate(starts), np.concatenate(ends)


def repeated_starts(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each text, which positions start a string of `length` bytes that also starts elsewhere in the texts."""
    sizes = np.array([len(t) + 1 for t in texts])
    ends, n = np.cumsum(sizes) - 1, int(sizes.sum())
    symbols = np.zeros(n, np.int64)
    inside = np.ones(n, bool)
    inside[ends] = False
    symbols[inside] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + len(texts)
    symbols[ends] = np.arange(len(texts))  # each text ends in a symbol of its own
    # Suffixes in order, by multiplying the length that they are sorted by: as many ranks as fit make one number.
    # A rank is the first place of the suffixes that tie, and only those are sorted again.
    order, rank, tied, size, kinds = np.arange(n), symbols.copy(), np.arange(n), 1, int(symbols.max()) + 2
    while len(tied):
        parts = max(2, 63 // kinds.bit_length())
        key = rank.copy()
        for k in range(1, parts):
            key *= kinds
            key[: max(0, n - k * size)] += rank[k * size :] + 1
        at = order[tied]
        key = key[at]
        by_key = np.argsort(key)
        at, key = at[by_key], key[by_key]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first = np.flatnonzero(new)
        rank[at] = np.repeat(tied[first], np.diff(first, append=len(at)))
        order[tied] = at
        tied = tied[~(new & np.append(new[1:], True))]
        size, kinds = size * parts, n + 1
    before = order - 1  # the position before each suffix, whose symbol is the transform
    last, back = symbols[before], rank[before].astype(np.int32)
    by_symbol = np.empty(n, np.int32)
    by_symbol[back] = np.arange(n)  # equal symbols keep their order in the transform
    same = np.diff(last[by_symbol]) == 0
    previous, following = np.full(n, -1, np.int32), np.full(n, n, np.int32)
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    ended = last < len(texts)  # nothing comes before: neither the first nor the last of any range
    previous[ended], following[ended] = n, -1
    # apart[r]: the suffixes r - 1 and r are known to share less than `length` symbols.
    apart = np.zeros(n + 1, bool)
    apart[: len(texts) + 1] = apart[n] = True
    first = np.flatnonzero(np.concatenate([[True], ~same]))
    low, high = first, np.append(first[1:], n)
    apart[high] = True
    for _ in range(1, length):
        if not len(low):
            break
        size = high - low
        row = words.gather(low, size)
        low, high = np.sort(back[row[previous[row] < np.repeat(low, size)]]), np.sort(back[row[following[row] >= np.repeat(high, size)]]) + 1
        new = ~apart[high]
        low, high = low[new], high[new]
        apart[high] = True
    shared = ~apart[:-1] | ~apart[1:]
    return [shared[rank[e - s + 1 : e]] for e, s in zip(ends, sizes, strict=True)]


def _covered(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Byte ranges covered by the strings that start where `starts` is true, joined where they touch."""
    at = np.flatnonzero(starts)
    if not len(at):
        return []
    gap = np.flatnonzero(np.diff(at) > length)
    return list(zip(at[np.append(0, gap + 1)].tolist(), (at[np.append(gap, len(at) - 1)] + length).tolist(), strict=True))


def _occurrences(docs: DataFrame, length: int) -> DataFrame:
    """One row per piece of a document: its group, a hash of its text, and where it lies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            data, offsets = words.raw_bytes(batch.column("text"))
            row, group, start, end, content = [], [], [], [], []
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                g, s, e = pieces(data[a:b], length)
                view = data[a:b].tobytes()
                row.append(np.full(len(g), i))
                group.append(g), start.append(s), end.append(e)
                content += [hashlib.blake2b(view[x:y], digest_size=16).digest() for x, y in zip(s.tolist(), e.tolist(), strict=True)]
            at = np.concatenate(row)
            keys = [batch.column(c).take(pa.array(at)) for c in ("id_key", "text_key")]
            ranges = [pa.array(np.concatenate(x).astype(np.int32)) for x in (start, end)]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(np.concatenate(group)), pa.array(content, pa.binary()), *ranges], ["id_key", "text_key", "group", "content", "start", "end"])

    return docs.select(*row_keys(docs), "text").mapInArrow(run, "id_key long, text_key long, `group` long, content binary, start int, end int")


def _search(texts: DataFrame, length: int) -> DataFrame:
    """content and the ranges of it that repeat, for the different texts (group, content, piece) of each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(block: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
            ranges = [[{"start": a, "end": b} for a, b in _covered(s, length)] for s in repeated_starts([t for _, t in block], length)]
            return pa.RecordBatch.from_arrays([pa.array([c for c, _ in block], pa.binary()), pa.array(ranges, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], ["content", "ranges"])

        block, size, last = [], 0, None
        for batch in batches:
            for group, content, piece in zip(*(batch.column(c).to_pylist() for c in ("group", "content", "piece")), strict=True):
                if group != last and size > BLOCK_BYTES:
                    yield found(block)
                    block, size = [], 0
                block.append((content, piece))
                size, last = size + len(piece), group
        if block:
            yield found(block)

    return texts.repartition("group").sortWithinPartitions("group").mapInArrow(run, f"content binary, ranges {RANGES}")


def _search_large(texts: DataFrame, length: int) -> DataFrame:
    """As `_search`, for groups too large to sort in one task: counts the hashes of all their strings."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, piece in zip(batch.column("content").to_pylist(), batch.column("piece").to_pylist(), strict=True):
                each = [hashlib.blake2b(piece[i : i + length], digest_size=16).digest() for i in range(len(piece) - length + 1)]
                yield pa.RecordBatch.from_arrays([pa.array([content] * len(each), pa.binary()), pa.array(range(len(each)), pa.int32()), pa.array(each, pa.binary())], ["content", "start", "string"])

    all_strings = checkpoint_table(texts.sparkSession, texts.mapInArrow(strings, "content binary, start int, string binary"))
    repeated = all_strings.groupBy("string").count().filter("count > 1")
    ranges = F.collect_list(F.struct("start", (F.col("start") + length).alias("end"))).cast(RANGES)
    return all_strings.join(repeated, "string").groupBy("content").agg(ranges.alias("ranges"))


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """id_key, text_key and the ranges of bytes to remove, for the rows of `docs` that have any."""
    spark = docs.sparkSession
    with temporary_tables(spark) as outlast:
        found = checkpoint_table(spark, _occurrences(docs, length))
        groups = checkpoint_table(spark, found.groupBy("group").agg(F.count("*").alias("n")).filter("n > 1"))
        crowded = F.col("n") > found.count() * CROWDED_SHARE
        shared = checkpoint_table(spark, join_crowded(found, groups, ["group"], crowded).drop("n"))
        # Counted by content, so that a group with very many copies is a few rows from here on.
        contents = checkpoint_table(spark, shared.groupBy("group", "content").agg(F.count("*").alias("copies"), F.min(F.struct("id_key", "text_key", "start", "end")).alias("at")))
        several = contents.groupBy("group").agg(F.count("*").alias("n"), F.sum(F.col("at.end") - F.col("at.start")).alias("bytes")).filter("n > 1")
        # A piece that occurs whole more than once repeats everywhere; the search is for those that differ.
        wanted = contents.join(several, "group").select("group", "content", "bytes", "at.*").groupBy("id_key", "text_key").agg(F.collect_list(F.struct("group", "content", "bytes", "start", "end")).alias("cuts"))
        rows = docs.select(*row_keys(docs), F.encode("text", "UTF-8").alias("data")).join(wanted, ["id_key", "text_key"]).dropDuplicates(["id_key", "text_key"])
        cut = rows.select("data", F.explode("cuts").alias("c")).select("c.group", "c.content", "c.bytes", F.substr("data", F.col("c.start") + 1, F.col("c.end") - F.col("c.start")).alias("piece"))
        texts = checkpoint_table(spark, cut)
        searched = _search(texts.filter(F.col("bytes") <= 4 * BLOCK_BYTES), length).unionByName(_search_large(texts.filter(F.col("bytes") > 4 * BLOCK_BYTES), length))
        whole = contents.filter("copies > 1").select("content", F.array(F.struct(F.lit(0).alias("start"), (F.col("at.end") - F.col("at.start")).alias("end"))).cast(RANGES).alias("ranges"), "copies")
        once = searched.filter(F.size("ranges") > 0).join(whole, "content", "left_anti").withColumn("copies", F.lit(1).cast("long"))
        every = checkpoint_table(spark, whole.unionByName(once))
        placed = join_crowded(shared, every, ["content"], F.col("copies") > shared.count() * CROWDED_SHARE)
        placed = placed.select("id_key", "text_key", F.expr("transform(ranges, r -> struct(r.start + start as start, r.end + start as end))").alias("ranges"))
        return outlast(placed.groupBy("id_key", "text_key").agg(F.array_distinct(F.flatten(F.collect_list("ranges"))).alias("ranges")))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept, the bytes that are left, for each row of `docs`.

    Removed is every byte that lies in a string of `length` bytes which also
    starts elsewhere, in any row's text or further on in the same one; texts are
    judged as given, not as left. Matches never cross texts. Missing texts are
    empty; rows that repeat remove each other if they are long enough.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for data, ranges in zip(batch.column("data"), batch.column("ranges").to_pylist(), strict=True):
                data = data.as_py()
                parts, at, removed, spans = [], 0, 0, 0
                for start, end in sorted((r["start"], r["end"]) for r in ranges or []):
                    if end <= at and spans:
                        continue
                    if start > at or not spans:
                        parts.append(data[at:start])
                        spans += 1
                    removed += end - max(start, at)
                    at = end
                made.append((len(data), removed, spans, b"".join([*parts, data[at:]])))
            columns = [pa.array([m[k] for m in made], pa.int64() if k < 3 else pa.binary()) for k in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = docs.select("doc_id", *row_keys(docs), F.encode("text", "UTF-8").alias("data")).join(repeated_ranges(docs, length), ["id_key", "text_key"], "left")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "data", "ranges").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left when repeated passages of 400 bytes and more are removed."""
    left = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
