"""Packing documents into training sequences of a fixed length.

All documents' token ids are laid end to end and cut every `length` tokens, so
only the last sequence is padded. The first pass tokenises each partition and
writes its ids with their position in the partition; the partitions' totals,
summed in order, give every document its global position. The second pass cuts:
a document that crosses a boundary gives a piece to each sequence it reaches.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from ..sources.store import checkpoint_table
from . import words

SEQUENCE_LENGTH, END_ID = 4096, 2
TOKENIZER_FILE = "word_bpe_49k.json"

#: Where the tokenizer of `word_bpe_49k.json` cuts a lower-case text, besides at blanks.
CUTS = r"('s|'t|'re|'ve|'m|'ll|'d|\pN|[^\s\pL\pN]+)"


def plain_texts(texts: pa.Array) -> np.ndarray:
    """Which texts hold only ASCII and Latin-1 letters and signs.

    For these the tokenizer's Unicode rules and Arrow's cannot differ.
    """
    data, offsets = words.raw_bytes(texts)
    fine = np.zeros(256, bool)
    fine[[9, 10, 13, *range(0x20, 0x7F), *range(0x80, 0xC0), 0xC2, 0xC3]] = True
    odd = ~fine[data]
    odd[1:] |= (data[:-1] == 0xC2) & (data[1:] <= 0xA0)  # control characters and the no-break space
    odd[1:] |= (data[:-1] == ord("<")) & (data[1:] == ord("|"))  # a special token's name may begin here
    if not odd.any():
        return np.ones(len(texts), bool)
    seen = np.concatenate([[0], np.cumsum(odd)])
    return seen[offsets[1:]] == seen[offsets[:-1]]


def text_encoder(path: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function that gives the token ids of texts, end to end, and each text's offset in them.

    Made for a BPE tokenizer that lowers its input and marks the last token of
    a word: plain texts are cut into words here, and every distinct word is
    tokenised once.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer, normalizers, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    # Loaded once for both ways of cutting, since every worker holds it.
    whole = tokenizer.normalizer, tokenizer.pre_tokenizer
    by_word = normalizers.Sequence([]), pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    vocabulary = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode_all(texts: list[str], rules: tuple) -> list:
        tokenizer.normalizer, tokenizer.pre_tokenizer = rules
        return tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def encode_parts(new: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        new = new.to_pylist()
        joined = [" ".join(new[i : i + 500]) for i in range(0, len(new), 500)]
        ids = np.concatenate([np.array(e.ids, np.int64) for e in encode_all(joined, by_word)])
        return ids, np.diff(np.flatnonzero(ends_word[ids]), prepend=-1)

    parts = words.PieceCache(encode_parts, most_words=1_000_000)

    def encode_words(new: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lowered, whole_word = pc.utf8_lower(new), pc.utf8_is_alpha(new)
        cut = pc.replace_substring_regex(pc.if_else(whole_word, "", lowered), CUTS, r" \1 ")
        ids, offsets = parts.encode_flat(*words.split_words(pc.if_else(whole_word, lowered, cut)))
        return ids, np.diff(offsets)

    known = words.PieceCache(encode_words)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        plain = plain_texts(texts)
        flat, counts = known.encode_flat(*words.split_words(texts if plain.all() else pc.if_else(pa.array(plain), texts, "")))
        others = np.flatnonzero(~plain)
        if not len(others):
            return flat, counts
        each = np.split(flat, counts[1:-1])
        for i, e in zip(others, encode_all(texts.take(pa.array(others)).to_pylist(), whole), strict=True):
            each[i] = np.array(e.ids, np.int32)
        return np.concatenate(each), np.concatenate([[0], np.cumsum([len(e) for e in each])])

    return encode


def tokenised(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ids (little-endian 32-bit, with the end id), n_tokens, part and part_start, written once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, at = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in words.slices(batches):
            flat, offsets = encode(batch.column("text"))
            ends = offsets + np.arange(len(offsets))  # with an end id after each document
            data = np.full(ends[-1], END_ID, "<u4")
            data[np.delete(np.arange(ends[-1]), ends[1:] - 1)] = flat
            ids = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(data)])
            counts = np.diff(ends)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(counts), pa.array(np.full(len(batch), part, np.int32)), pa.array(at + ends[:-1])], ["doc_id", "ids", "n_tokens", "part", "part_start"])
            at += int(ends[-1])

    made = [StructField("ids", BinaryType()), StructField("n_tokens", LongType()), StructField("part", IntegerType()), StructField("part_start", LongType())]
    return checkpoint_table(docs.sparkSession, docs.select("doc_id", "text").mapInArrow(run, StructType([docs.schema["doc_id"], *made])))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece of a document in a sequence.

    doc_id, start and length (which of the document's ids), ids, ids_crc32,
    doc_tokens, sequence_id and offset (where in the sequence). Every id lies in
    exactly one piece, sequences have no gaps, and all but the last are full. A
    missing or empty text is a document of the end id alone; rows that repeat
    are packed as often as they occur; other columns are ignored.
    """
    written = tokenised(docs, tokenizer)
    totals = written.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # a row per partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    begin, end, cut = F.col("begin"), F.col("begin") + F.col("n_tokens"), F.col("sequence_id") * length
    pieces = (
        written.join(F.broadcast(bases), "part")
        .withColumn("begin", F.col("base") + F.col("part_start"))
        .withColumn("sequence_id", F.explode(F.sequence(F.floor(begin / length), F.floor((end - 1) / length))))
        .withColumn("first", F.greatest(begin, cut))
        .withColumn("length", F.least(end, cut + length) - F.col("first"))
        .withColumn("start", F.col("first") - begin)
        .withColumn("ids", F.substr("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")))
    )
    return pieces.select("doc_id", "start", "length", "ids", F.crc32("ids").alias("ids_crc32"), F.col("n_tokens").alias("doc_tokens"), "sequence_id", (F.col("first") - cut).alias("offset"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which part of each document lies where in the packed training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer).drop("ids")
