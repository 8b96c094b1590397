"""Words of a batch of texts as numpy arrays, shared by the operators that read whole texts in Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task holds in its work arrays at a time; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in small batches, with missing texts as empty ones."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        batch = batch.set_column(batch.schema.get_field_index(column), column, texts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + SLICE_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts and the offsets at which each text begins (and the last ends)."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Codes of all words in order, the distinct words, and the offsets at which each text's codes begin.

    Words are runs of characters other than the six ASCII blanks and line breaks.
    """
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    full = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    if not full.all():
        words, owner = words.filter(pa.array(full)), owner[full]
    coded = words.dictionary_encode()
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary, offsets


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, end to end."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)


class PieceCache:
    """Token ids of words that a task has met before, so that each is tokenised about once."""

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], most_words: int = 300_000) -> None:
        """`encode` gives the ids of an array of words, end to end, and each word's count."""
        self.encode, self.most_words = encode, most_words
        self.clear()

    def clear(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def look_up(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All known ids, and where in them each of the distinct words starts and how many ids it has."""
        if len(self.known) > self.most_words:
            self.clear()
        places = pc.index_in(distinct, self.known)
        is_new = pc.is_null(places)
        at = pc.fill_null(places, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = distinct.filter(is_new)
        if len(new):
            at[at < 0] = len(self.known) + np.arange(len(new))
            ids, lengths = self.encode(new)
            self.known = pa.concat_arrays([self.known, new])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        return self.ids, self.starts[at], self.lengths[at]

    def encode_flat(self, codes: np.ndarray, distinct: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts, given as by `split_words`, and each text's offset in them."""
        ids, starts, lengths = self.look_up(distinct)
        counts = lengths[codes]
        return ids[gather(starts[codes], counts)], np.concatenate([[0], np.cumsum(counts)])[offsets]
