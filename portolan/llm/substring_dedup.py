"""Removing passages of words that occur earlier in the corpus.

Candidate passages meet in shards of bounded size. Each shard gets a compressed
full-text index over its words; backward search from the end of every window
gives its matching statistics, and the windows that match over their full
length are traced to their earliest occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from portolan.llm.fm_index import FMIndex, matching_lengths
from portolan.llm.hashing import BYTE_CODES, Stretches, mix
from portolan.llm.repeats import Tokens, covered, earlier_windows, with_runs
from portolan.llm.rows import as_bytes, numbered

#: Words are what stands between these bytes.
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes hashed at once; a longer text is cut at a blank.
_PIECE = 1 << 22


def word_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of a text given as bytes."""
    out, low = [], 0
    while low < len(data):
        piece = data[low:low + _PIECE]
        if low + len(piece) < len(data):
            blanks = np.flatnonzero(_BLANK[piece])
            # A word longer than a piece is taken whole.
            end = blanks[-1] + 1 if len(blanks) else next(iter(np.flatnonzero(_BLANK[data[low:]])), len(data) - low)
            piece = data[low:low + max(1, end)]
        inside = np.zeros(len(piece) + 2, np.int8)
        inside[1:-1] = ~_BLANK[piece]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        out.append(mix(Stretches(BYTE_CODES[piece]).of(starts, ends) + (ends - starts).astype(np.uint64)))
        low += len(piece)
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def search_words(texts: list[np.ndarray], window: int) -> np.ndarray:
    """Whether each window of ``texts``, which are in document order, starts earlier too."""
    lengths = np.array([len(x) + 1 for x in texts])
    joined = np.concatenate([x for text in texts for x in (text, np.zeros(1, np.uint64))])
    breaks = np.cumsum(lengths) - 1
    _, symbols = np.unique(joined, return_inverse=True)
    symbols = symbols + 1
    symbols[breaks] = 0
    index = FMIndex(symbols, window)
    starts = np.concatenate([np.arange(b - n + 1, b - window + 1) for b, n in zip(breaks, lengths)])
    matched, low, high = matching_lengths(index, symbols, starts + window, window)
    full = np.flatnonzero(matched == window)
    earlier = np.zeros(len(starts), bool)
    if len(full):
        bounds, which = np.unique(low[full], return_inverse=True)
        tops = np.zeros(len(bounds), np.int64)
        tops[which] = high[full]
        first = np.minimum.reduceat(np.append(index.places, index.size), np.stack((bounds, tops), 1).ravel())[::2]
        earlier[full] = first[which] < starts[full]
    return earlier


def _rebuild(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for data, runs in zip(as_bytes(batch.column("text")), batch.column("runs").to_pylist()):
                words = data.tobytes().split()
                if runs:
                    gone = covered(len(words), runs, window)
                    kept.append(b" ".join([w for w, x in zip(words, gone.tolist()) if not x]))
                    removed.append(int(gone.sum()))
                else:
                    kept.append(b" ".join(words))
                    removed.append(0)
                sizes.append(len(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"])

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Drop each word inside a run of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or earlier in the same one;
    passages may overlap, and all are judged on the texts as given. Returns one
    row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``,
    the kept words joined by one space. A null or empty text has no words.
    Null ids come last; rows that share an id are ordered by text, so that of
    equal rows one keeps its words. Other columns are ignored.
    """
    rows = numbered(docs, id_col, text_col)
    tokens = Tokens(symbols=word_codes, codes=lambda x: x, kind=np.uint64, window=window, gram=min(6, window))
    joined = with_runs(rows, earlier_windows(rows, tokens, search_words))
    kind = dict(rows.dtypes)["doc_id"]
    return joined.select("doc_id", "text", "runs").mapInArrow(_rebuild(window), f"doc_id {kind}, n_words long, n_removed long, kept_text string")
