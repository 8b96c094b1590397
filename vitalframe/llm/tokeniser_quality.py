"""Quality rules that ask how well public tokenisers fit a document.

Natural text of a language is cut into tokens of a typical length; junk falls
apart into short tokens and single bytes, and repetition shows as low token
entropy. Each measure has a band per language, taken from the corpus itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ..sources.store import checkpoint_table
from . import words

VOCABULARY = "piece_bpe_32k.model"
MIN_WORDS, REPEAT_WINDOW, MOST_REPEATED_PERCENT = 20, 8, 30
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _piece_encoder(path: str) -> tuple[words.PieceCache, np.ndarray]:
    """Tokens of distinct words, and which ids stand for single bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])

    def encode(new: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = model.encode(new.to_pylist(), num_threads=1)
        return np.fromiter((i for each in ids for i in each), np.int32), np.array([len(each) for each in ids], np.int64)

    return words.PieceCache(encode), is_byte


def repeated_words(codes: np.ndarray, offsets: np.ndarray, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, how many words lie in a window of `window` words that occurs twice or more in the text."""
    rows, lengths = len(offsets) - 1, np.diff(offsets)
    starts_here = np.maximum(lengths - window + 1, 0)
    at = words.gather(offsets[:-1], starts_here)
    if not len(at):
        return np.zeros(rows, np.int64)
    # Number the windows exactly, by doubling: pairs of numbered runs get a number for the run twice as long.
    number, length, padded = codes, 1, len(codes)
    while length < window:
        step = min(length, window - length)
        ahead = np.full(padded, -1, np.int64)
        ahead[: padded - step] = number[step:]
        number = np.unique((number + 1) * (int(ahead.max()) + 2) + ahead + 1, return_inverse=True)[1]
        length += step
    key = np.repeat(np.arange(rows), starts_here) * (int(number.max()) + 1) + number[at]
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    change = np.zeros(padded + 1, np.int64)
    np.add.at(change, at[twice], 1)
    np.add.at(change, at[twice] + window, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return covered[offsets[1:]] - covered[offsets[:-1]]


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of the text."""
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    worded = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    coded = lines.filter(worded).dictionary_encode()
    owner = owner[worded.to_numpy(zero_copy_only=False)]
    key = np.sort(owner * (len(coded.dictionary) + 1) + coded.indices.to_numpy(zero_copy_only=False))
    again = key[1:][key[1:] == key[:-1]]
    return np.bincount(again // (len(coded.dictionary) + 1), minlength=len(texts))


def _token_measures(ids: np.ndarray, offsets: np.ndarray, is_byte: np.ndarray, word_chars: np.ndarray) -> list[np.ndarray]:
    """Characters per token, share of tokens that are single bytes, and token entropy as a share of the most possible."""
    rows, n = len(offsets) - 1, np.diff(offsets)
    owner = np.repeat(np.arange(rows), n)
    key = np.sort(owner * len(is_byte) + ids)
    edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    counts = np.diff(edges, append=len(key))
    who = key[edges] // len(is_byte) if len(key) else edges
    spread = np.bincount(who, counts * np.log2(np.maximum(counts, 1)), minlength=rows)
    most = np.log2(np.maximum(n, 2))
    entropy = np.where(n > 1, most - spread / np.maximum(n, 1), 0)
    return [word_chars / np.maximum(n, 1), np.bincount(owner[is_byte[ids]], minlength=rows) / np.maximum(n, 1), entropy / most]


def measure_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, lang, the counts in COUNTS, chars_per_token, byte_share and entropy_share, from whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, is_byte = _piece_encoder(vocabulary)
        symbol = np.isin(np.arange(256), list(SYMBOLS))
        for batch in words.slices(batches):
            texts = batch.column("text")
            data, byte_offsets = words.raw_bytes(texts)
            codes, distinct, offsets = words.split_words(texts)
            chars = np.concatenate([[0], np.cumsum(pc.utf8_length(distinct).to_numpy(zero_copy_only=False)[codes])])[offsets]
            word_chars = np.diff(chars).astype(np.int64)
            counts = [np.diff(offsets), word_chars, np.diff(np.searchsorted(np.flatnonzero(symbol[data]), byte_offsets)), _repeated_lines(texts), repeated_words(codes, offsets)]
            measures = _token_measures(*cache.encode_flat(codes, distinct, offsets), is_byte, word_chars)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), *[pa.array(c.astype(np.int64)) for c in counts], *[pa.array(m.astype(np.float64)) for m in measures]], names)

    names = ["doc_id", "lang", *COUNTS, "chars_per_token", "byte_share", "entropy_share"]
    fields = [docs.schema["doc_id"], docs.schema["lang"], *[StructField(c, LongType()) for c in COUNTS], *[StructField(c, DoubleType()) for c in names[-3:]]]
    return docs.select("doc_id", "lang", "text").mapInArrow(run, StructType(fields))


#: A document is rejected where one measure is ONE_OFF standard deviations on the wrong side of what is usual,
#: or where characters per token and entropy together are BOTH_OFF.
ONE_OFF, BOTH_OFF = 4.0, 3.2
#: Documents in the smallest group with bands of its own, however large the table is.
GROUP_ROWS = 50


def _length_trend(usable: DataFrame) -> Column:
    """How entropy_share changes with length_class: the mean step from each class to the next within a language, added up."""
    middles = usable.groupBy("language", "length_class").agg(F.percentile_approx("entropy_share", 0.5, 1000).alias("middle"), F.count("*").alias("n"))
    shorter = middles.select("language", (F.col("length_class") + 1).alias("length_class"), F.col("middle").alias("before"), F.col("n").alias("n_before"))
    weight = F.least("n", "n_before")
    step = F.sum((F.col("middle") - F.col("before")) * weight) / F.sum(weight)
    steps = dict(middles.join(shorter, ["language", "length_class"]).groupBy("length_class").agg(step).collect())  # at most 63 lengths
    levels = np.cumsum([steps.get(k, 0.0) for k in range(64)]).tolist()
    return F.element_at(F.array(*map(F.lit, levels)), F.col("length_class") + 1)


def _bands(measured: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Middle and robust spread of each token measure, for each group that is large enough."""

    def band(column: str, floor: float):
        low, middle, high = (F.percentile_approx(column, p, 1000) for p in (0.25, 0.5, 0.75))
        return F.struct(middle.alias("middle"), F.greatest((high - low) / 1.349, F.lit(floor)).alias("spread")).alias(column)

    grouped = measured.groupBy(*by).agg(band("chars_per_token", 0.02), band("entropy_share", 0.01), band("byte_share", 0.02), F.count("*").alias("n"))
    bands = grouped.filter(F.col("n") >= GROUP_ROWS).select(*by, F.struct("chars_per_token", "entropy_share", "byte_share").alias(name))
    return checkpoint_table(measured.sparkSession, bands)  # so that the join knows its size


def judge_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: its counts, token measures, base_failed and kept.

    A document fails the base rules with fewer than MIN_WORDS words, or with
    more than MOST_REPEATED_PERCENT of them in repeated passages. The others are
    held against the bands of their language and length (powers of two), taken
    from all documents that pass the base rules, copies counted once; a group
    too small for bands of its own uses those of its language over all lengths,
    with entropy corrected for length. In a language too small for these, only
    the base rules reject. A missing text is an empty one, a missing language a
    language of its own.
    """
    measured = checkpoint_table(
        docs.sparkSession,
        measure_documents(docs, vocabulary)
        .withColumn("length_class", F.floor(F.log2(F.greatest("n_words", F.lit(1)))).cast("int"))
        .withColumn("language", F.coalesce("lang", F.lit("")))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))),
    )
    usable = measured.filter(~F.col("base_failed")).select("language", "length_class", "n_words", "chars_per_token", "byte_share", "entropy_share").distinct()
    trend = _length_trend(usable)
    own = _bands(usable, ["language", "length_class"], "own")
    overall = _bands(usable.withColumn("entropy_share", F.col("entropy_share") - trend), ["language"], "overall")
    joined = measured.join(own, ["language", "length_class"], "left").join(overall, "language", "left")
    at_length = F.col("overall").withField("entropy_share.middle", F.col("overall.entropy_share.middle") + trend)
    joined = joined.withColumn("band", F.coalesce("own", at_length))

    def below(column: str):
        return (F.col(f"band.{column}.middle") - F.col(column)) / F.col(f"band.{column}.spread")

    chars, entropy = below("chars_per_token"), below("entropy_share")
    odd = (F.greatest(chars, entropy, -below("byte_share")) > ONE_OFF) | ((chars + entropy) / 2**0.5 > BOTH_OFF)
    return joined.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(odd, F.lit(False))).select("doc_id", *COUNTS, "base_failed", "kept", "chars_per_token", "byte_share", "entropy_share")


def tokeniser_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like text of their language to a public tokeniser, and which like junk."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
