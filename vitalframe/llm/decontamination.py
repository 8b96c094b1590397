"""Finding and removing passages of benchmark items in training documents.

The items are cut into windows of consecutive normalised words. Their hashes go
to every task as a sorted set; a task looks up the windows of its documents,
verifies each hit word by word and marks the words covered. The documents are
read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from . import words

WINDOW_WORDS = 10
#: Bytes of item text that a task holds at a time. Larger benchmarks are dealt into blocks of about this size, which a
#: task takes one after another for each slice of its documents.
BLOCK_BYTES = 16 << 20
U64 = np.uint64

#: What each byte of a text becomes: a small letter, a digit or a part of a longer character stays, anything else parts words.
FOLDED = np.full(256, ord(" "), np.uint8)
FOLDED[ord("0") : ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
FOLDED[ord("a") : ord("z") + 1] = FOLDED[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
FOLDED[128:] = np.arange(128, 256)


def normalised(texts: pa.Array) -> pa.Array:
    """The texts with A-Z in lower case and every other ASCII character but letters and digits as a blank."""
    data, offsets = words.raw_bytes(texts)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(FOLDED[data]))


def _window_hashes(codes: np.ndarray, starts: np.ndarray, length: int, factor: int) -> np.ndarray:
    """A hash of the `length` word codes from each start on."""
    out = np.zeros(len(starts), U64)
    for k in range(length):
        out = out * U64(factor) + codes[starts + k].astype(U64) + U64(1)
    return out ^ (out >> U64(31))


@dataclass
class WindowSet:
    """The different windows of one length: sorted hashes, a place in the item words, and the items that have each."""

    length: int
    factor: int
    hashes: np.ndarray
    places: np.ndarray
    first_item: np.ndarray
    items: np.ndarray


@dataclass
class BenchmarkBlock:
    """Windows of some benchmark items, over codes into their vocabulary."""

    ids: list[str]
    vocabulary: pa.Array
    codes: np.ndarray
    sets: list[WindowSet]

    @classmethod
    def of(cls, ids: list[str], texts: pa.Array, window: int) -> BenchmarkBlock:
        codes, vocabulary, offsets = words.split_words(normalised(texts))
        n = np.diff(offsets)
        counts = np.where(n >= window, n - window + 1, np.minimum(n, 1))
        starts, owner = words.gather(offsets[:-1], counts), np.repeat(np.arange(len(n)), counts)
        lengths = np.minimum(n, window)[owner]
        sets = [_window_set(codes, starts[lengths == k], owner[lengths == k], int(k)) for k in np.unique(lengths)]
        return cls(ids, vocabulary, codes, sets)

    def hits(self, distinct: pa.Array, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words lie in a window of the items, and pairs of a text and an item in it, by their numbers."""
        place = pc.fill_null(pc.index_in(distinct, self.vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        known = place[codes] if len(codes) else codes
        every, total = np.arange(len(known)), len(known)
        next_unknown = np.minimum.accumulate(np.where(known < 0, every, total)[::-1])[::-1]
        reach = np.minimum(next_unknown, np.repeat(offsets[1:], np.diff(offsets))) - every
        edges, pairs = np.zeros(total + 1, np.int64), [np.zeros(0, np.int64)]
        for s in self.sets:
            start = np.flatnonzero(reach >= s.length)
            hashes = _window_hashes(known, start, s.length, s.factor)
            at = np.minimum(np.searchsorted(s.hashes, hashes), len(s.hashes) - 1)
            met = s.hashes[at] == hashes
            start, at = start[met], at[met]
            real = np.ones(len(start), bool)
            for k in range(s.length):
                real &= known[start + k] == self.codes[s.places[at] + k]
            start, at = start[real], at[real]
            np.add.at(edges, start, 1)
            np.add.at(edges, start + s.length, -1)
            owner = np.searchsorted(offsets, start, "right") - 1
            seen = np.unique(owner * len(s.hashes) + at)  # each window of a text once
            owner, at = seen // len(s.hashes), seen % len(s.hashes)
            each = s.first_item[at + 1] - s.first_item[at]
            pairs.append(np.unique(np.repeat(owner, each) * len(self.ids) + s.items[words.gather(s.first_item[at], each)]))
        texts, items = np.divmod(np.unique(np.concatenate(pairs)), max(1, len(self.ids)))
        return np.cumsum(edges[:-1]) > 0, texts, items


def _window_set(codes: np.ndarray, starts: np.ndarray, owner: np.ndarray, length: int) -> WindowSet:
    factor = 0x9E3779B97F4A7C15
    while True:
        hashes = _window_hashes(codes, starts, length, factor)
        order = np.argsort(hashes, kind="stable")
        new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
        first = np.flatnonzero(new)
        places = starts[order][first]
        same_as = np.repeat(places, np.diff(first, append=len(order)))
        if all((codes[starts[order] + k] == codes[same_as + k]).all() for k in range(length)):
            return WindowSet(length, factor, hashes[order][first], places, np.append(first, len(order)), owner[order])
        factor = (factor * 5 + 2) % 2**64 | 1  # two different windows had one hash


def _word_bytes(folded: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a normalised text starts and ends, in bytes."""
    inside = np.concatenate([[False], np.frombuffer(folded, np.uint8) != ord(" "), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def benchmark_blocks(benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> list:
    """Broadcast blocks of the items' windows, each of bounded size; `benchmark` has item_id and text."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // block_bytes + 1
    blocks = []
    for number in range(count):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == number).toArrow()
        ids, texts = rows.column("item_id").to_pylist(), rows.column("text").combine_chunks().cast(pa.large_string())
        blocks.append(spark.sparkContext.broadcast(BenchmarkBlock.of(ids, texts, window)))
    return blocks


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """`docs` with n_words, n_hit, items and spans.

    Words are runs of ASCII letters, in lower case, digits and non-ASCII
    characters. A window is `window` words in a row of an item, or all words of
    a shorter item. n_hit counts the words that lie in an occurrence of any
    window; items lists the ids of the items with one, as strings in order, each
    once; spans has the byte ranges in UTF-8 from the first to the last word of
    each stretch that is hit. Missing and empty texts have no words, on either
    side; a missing item id is an empty string. Columns of `docs` named like a
    result are replaced.
    """
    blocks = benchmark_blocks(benchmark, window, block_bytes)
    made = [StructField("n_words", LongType()), StructField("n_hit", LongType()), StructField("items", ArrayType(StringType()))]
    made.append(StructField("spans", ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))))
    kept = [c for c in docs.columns if c not in {f.name for f in made}]
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def each_block() -> Iterator[BenchmarkBlock]:
        if len(blocks) == 1:
            yield blocks[0].value
        else:
            yield from (b.load_from_path(b._path) for b in blocks)  # not kept, so that one is in memory at a time

    def scan(texts: pa.Array) -> list[pa.Array]:
        folded = normalised(texts)
        codes, distinct, offsets = words.split_words(folded)
        hit, items = np.zeros(len(codes), bool), [set() for _ in range(len(texts))]
        for block in each_block():
            more, owner, item = block.hits(distinct, codes, offsets)
            hit |= more
            for text, number in zip(owner.tolist(), item.tolist(), strict=True):
                items[text].add(block.ids[number])
        n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[offsets])
        spans: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(n_hit).tolist():
            starts, ends = _word_bytes(folded[i].as_buffer().to_pybytes())
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[offsets[i] : offsets[i + 1]].astype(np.int8), [0]])))
            spans[i] = [{"start": a, "end": b} for a, b in zip(starts[edges[::2]].tolist(), ends[edges[1::2] - 1].tolist(), strict=True)]
        return [pa.array(np.diff(offsets)), pa.array(n_hit), pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(spans, span_type)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            start = 0
            for part in words.slices(iter([whole.select(["text"])])):
                rows = whole.slice(start, len(part))
                start += len(part)
                yield pa.RecordBatch.from_arrays([*rows.columns, *scan(part.column("text"))], [*whole.schema.names, *(f.name for f in made)])

    return docs.select(*kept).mapInArrow(run, StructType([*(docs.schema[c] for c in kept), *made]))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any passage of a benchmark item."""
    return find_benchmark_passages(docs, benchmark).filter("n_hit = 0").select(docs.columns)


def cut_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with the passages of benchmark items cut out of their texts."""
    found = find_benchmark_passages(docs, benchmark)
    others = [c for c in found.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                if spans:
                    data = text.encode()
                    starts, ends = [0, *(s["end"] for s in spans)], [*(s["start"] for s in spans), len(data)]
                    text = b"".join(data[a:b] for a, b in zip(starts, ends, strict=True)).decode()
                texts.append(text)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string())], [*others, "text"])

    cut = found.select(*others, "text").mapInArrow(run, StructType([*(found.schema[c] for c in others), StructField("text", StringType())]))
    return cut.select(docs.columns)


def _id_digest(items: Column) -> Column:
    return F.sha2(F.array_join(items, ","), 256)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is taken from which benchmark items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), _id_digest(F.col("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
