"""A quality classifier: gradient-boosted trees over document statistics.

Trees are grown on histograms of binned statistics from a bounded sample of
labelled documents. The finished model is a set of flat arrays, so a task scores
a whole batch of documents by walking each tree level by level in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from . import words

#: Labelled documents that the model is fitted on, at most; chosen by a hash of their id.
TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, LEARNING_RATE, LEAF_PENALTY = 60, 4, 64, 0.2, 1.0
#: Documents scored at least this high are kept.
ACCEPTED = 0.7

#: Kinds of characters that are counted, by their bytes in UTF-8.
BYTE_KINDS = {
    "lower": range(ord("a"), ord("z") + 1),
    "upper": range(ord("A"), ord("Z") + 1),
    "digit": range(ord("0"), ord("9") + 1),
    "stop": b".,;:?",
    "shout": b"!",
    "symbol": b"#*$%&|<>@=_~^{}[]\\/+",
    "break": b"\n",
    "blank": b" \t",
    "other_letter": range(0xC2, 0xF5),
}


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text, from all of it; an empty text has zeros."""
    data, offsets = words.raw_bytes(texts)
    rows, sizes = len(texts), np.diff(offsets)
    kind = np.zeros(256, np.uint8)
    for number, members in enumerate(BYTE_KINDS.values(), 1):
        kind[list(members)] = number
    kinds = kind[data]
    counts = np.zeros((rows, len(BYTE_KINDS)))
    for number in range(1, len(BYTE_KINDS) + 1):
        counts[:, number - 1] = np.diff(np.searchsorted(np.flatnonzero(kinds == number), offsets))
    codes, distinct, starts = words.split_words(texts)
    n_words = np.diff(starts)
    owner = np.repeat(np.arange(rows), n_words)
    same = np.zeros(len(codes), bool)
    same[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    pairs = np.sort(owner * max(1, len(distinct)) + codes)
    first = np.ones(len(pairs), bool)
    first[1:] = pairs[1:] != pairs[:-1]
    n_distinct = np.bincount(pairs[first] // max(1, len(distinct)), minlength=rows)
    # Word pairs that occurred before in the same text; a pair never spans two texts.
    within, kinds_of_pair = owner[1:] == owner[:-1], max(1, len(distinct)) ** 2
    pair = (codes[1:] * max(1, len(distinct)) + codes[:-1])[within]
    if rows * kinds_of_pair >= 2**63:
        pair, kinds_of_pair = np.unique(pair, return_inverse=True)[1], len(pair)
    pair = np.sort(owner[1:][within] * kinds_of_pair + pair)
    n_repeated = np.bincount(pair[1:][pair[1:] == pair[:-1]] // kinds_of_pair, minlength=rows)
    per_byte, per_word = np.maximum(sizes, 1), np.maximum(n_words, 1)
    return np.column_stack([
        counts / per_byte[:, None],
        np.log1p(n_words),
        (sizes - counts[:, 6] - counts[:, 7]) / per_word,
        counts[:, 5] / per_word,
        counts[:, 4] / per_word,
        counts[:, 1] / np.maximum(counts[:, 0] + counts[:, 1], 1),
        n_distinct / per_word,
        np.bincount(owner[same], minlength=rows) / per_word,
        n_repeated / per_word,
    ]).astype(np.float64)


@dataclass
class Trees:
    """Complete binary trees as flat arrays: node k has the children 2k + 1 and 2k + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of `x`."""
        total, every = np.full(len(x), self.start), np.arange(len(x))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[every, features[node]] > thresholds[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boosted trees with logistic loss; splits are chosen on histograms of at most BINS bins a statistic."""
    nodes, n_features = 2**DEPTH - 1, x.shape[1]
    share = min(max(float(y.mean()) if len(y) else 0.5, 1e-3), 1 - 1e-3)
    model = Trees(np.zeros((TREES, nodes), np.int64), np.full((TREES, nodes), np.inf), np.zeros((TREES, nodes + 1)), float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) for j in range(n_features)]
    bins = np.column_stack([np.searchsorted(e, x[:, j], "left") for j, e in enumerate(edges)])
    flat = bins + np.arange(n_features) * BINS
    score = np.full(len(y), model.start)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-score))
        gradient, curvature, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for depth in range(DEPTH):
            first, width = 2**depth - 1, 2**depth
            cell = ((node - first)[:, None] * (n_features * BINS) + flat).ravel()
            shape = (width, n_features, BINS)
            g = np.bincount(cell, np.repeat(gradient, n_features), np.prod(shape)).reshape(shape).cumsum(axis=2)
            h = np.bincount(cell, np.repeat(curvature, n_features), np.prod(shape)).reshape(shape).cumsum(axis=2)
            whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + LEAF_PENALTY) + (whole_g - g) ** 2 / (whole_h - h + LEAF_PENALTY) - whole_g**2 / (whole_h + LEAF_PENALTY)
            gain[(h < 1) | (whole_h - h < 1)] = 0
            for k, best in enumerate(gain.reshape(width, -1).argmax(axis=1)):
                feature, cut = divmod(int(best), BINS)
                if gain[k, feature, cut] > 1e-9 and cut < len(edges[feature]):
                    model.features[t, first + k], model.thresholds[t, first + k] = feature, edges[feature][cut]
            node = 2 * node + 1 + (x[np.arange(len(x)), model.features[t, node]] > model.thresholds[t, node])
        leaf = node - nodes
        sums = [np.bincount(leaf, v, nodes + 1) for v in (gradient, curvature)]
        model.leaves[t] = LEARNING_RATE * sums[0] / (sums[1] + LEAF_PENALTY)
        score += model.leaves[t][leaf]
    return model


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> Trees:
    """Fit the trees on labelled documents that are not held out, `most_rows` of them at most."""
    usable = labels.filter(~held_out(labels["doc_id"]) & labels["quality"].isNotNull() & labels["doc_id"].isNotNull())
    chosen = usable.select("doc_id", F.col("quality").cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            x = text_statistics(batch.column("text"))
            rows = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), rows], ["label", "statistics"])

    # At most `most_rows` ids, so they fit in every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    rows = sample.mapInArrow(measure, "label double, statistics array<double>").toArrow()
    if not rows.num_rows:
        return fit_trees(np.zeros((0, 1)), np.zeros(0))
    x = rows.column("statistics").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
    y = rows.column("label").to_numpy()
    order = np.lexsort((*x.T, y))  # the same model however the rows arrive
    return fit_trees(x[order], y[order])


def score_documents(docs: DataFrame, model: Trees) -> DataFrame:
    """`docs` with score (0 to 1, higher is better) and predicted (1 where the document is accepted).

    A missing text scores as an empty one. Only the text matters to the score.
    Input columns named like a result are replaced.
    """
    kept = [c for c in docs.columns if c not in ("score", "predicted")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            scores = [model.predict(text_statistics(b.column("text"))) for b in words.slices(iter([whole.select(["text"])]))]
            score = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*whole.columns, pa.array(score), pa.array((score >= ACCEPTED).astype(np.int32))], [*whole.schema.names, "score", "predicted"])

    made = [StructField("score", DoubleType()), StructField("predicted", IntegerType())]
    return docs.select(*kept).mapInArrow(run, StructType([*[docs.schema[c] for c in kept], *made]))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is, by a classifier trained on the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    text_last = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), "text")
    return score_documents(text_last, model).drop("text")
