"""Removing byte strings that occur earlier in the corpus.

Candidate strings meet in shards of bounded size. Each shard is sorted into a
suffix array by the difference-cover method; neighbours in that order that
share a prefix of the full length are occurrences of one string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from portolan.llm.hashing import BYTE_CODES
from portolan.llm.repeats import Tokens, covered, earlier_windows, with_runs
from portolan.llm.rows import as_bytes, numbered
from portolan.llm.suffix_array import suffix_array


def _same_prefix(text: np.ndarray, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Whether the strings of ``length`` bytes at ``left`` and ``right`` are equal."""
    same = np.arange(len(left))
    # The eight bytes from each place on as one number.
    eights = np.ndarray(len(text) + 1, np.uint64, np.append(text, np.zeros(8, np.uint8)), strides=(1,)).copy()
    offsets = [*range(0, length - 7, 8), length - 8] if length >= 8 else []
    for at in offsets:
        same = same[eights[left[same] + at] == eights[right[same] + at]]
    for at in range(0 if length < 8 else length, length):
        same = same[text[left[same] + at] == text[right[same] + at]]
    out = np.zeros(len(left), bool)
    out[same] = True
    return out


def search_bytes(texts: list[np.ndarray], window: int) -> np.ndarray:
    """Whether each window of ``texts``, which are in document order, starts earlier too."""
    lengths = np.array([len(x) + 1 for x in texts])
    breaks = np.cumsum(lengths) - 1
    raw = np.concatenate([x for text in texts for x in (text, np.zeros(1, np.uint8))])
    symbols = raw.astype(np.int64) + 2
    symbols[breaks] = 1
    starts = np.concatenate([np.arange(b - n + 1, b - window + 1) for b, n in zip(breaks, lengths)])
    whole = np.zeros(len(raw), bool)
    whole[starts] = True
    order = suffix_array(symbols)
    order = order[whole[order]]
    same = _same_prefix(raw, order[:-1], order[1:], window)
    heads = np.flatnonzero(np.concatenate(([True], ~same)))
    first = np.repeat(np.minimum.reduceat(order, heads), np.diff(np.append(heads, len(order))))
    earlier = np.zeros(len(raw), bool)
    earlier[order] = first < order
    return earlier[starts]


def _rebuild(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, spans = [], [], [], []
            for data, runs in zip(as_bytes(batch.column("text")), batch.column("runs").to_pylist()):
                gone = covered(len(data), runs, window) if runs else np.zeros(0, bool)
                kept.append((data[~gone] if runs else data).tobytes())
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 100) -> DataFrame:
    """Drop each byte inside a string of ``window`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or earlier in the same one;
    strings may overlap, never cross documents, and are judged on the texts as
    given. Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (separate removed stretches) and ``kept``, the remaining bytes,
    which may cut a character in two. A null text is empty. Null ids come last;
    rows that share an id are ordered by text. Other columns are ignored.
    """
    rows = numbered(docs, id_col, text_col)
    tokens = Tokens(symbols=lambda x: x, codes=BYTE_CODES.__getitem__, kind=np.uint8, window=window, gram=min(24, window))
    joined = with_runs(rows, earlier_windows(rows, tokens, search_bytes))
    kind = dict(rows.dtypes)["doc_id"]
    return joined.select("doc_id", "text", "runs").mapInArrow(
        _rebuild(window), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
