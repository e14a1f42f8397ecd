"""Finding benchmark passages in training documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.rows import add_column, as_bytes, stored
from portolan.llm.wu_manber import PatternSet

#: Bytes of benchmark text that one task searches for; a larger benchmark is split.
BLOCK_BYTES = 16 << 20

#: A to Z become a to z; all other ASCII but digits and letters parts words.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


class _Benchmark:
    """The words of all items as numbers, and pattern sets by length."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        texts = [np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in split_words(text)], np.int32) for _, text in items]
        sizes = np.array([len(x) for x in texts], np.int64)
        self.ends = np.cumsum(sizes)
        words = np.concatenate(texts) if texts else np.zeros(0, np.int32)
        lengths = np.minimum(sizes, window)
        # A window starts at each word that has enough words after it in its item.
        left = np.repeat(self.ends, sizes) - np.arange(len(words))
        of_word = np.repeat(lengths, sizes)
        self.sets = [PatternSet(words, np.flatnonzero((of_word == n) & (left >= n)), int(n)) for n in np.unique(lengths[lengths > 0])]

    def search(self, text: bytes) -> tuple[int, list[int], list[str]]:
        """Number of words, places of the words hit, and items found."""
        known = self.numbers.get
        words = np.array([known(w, 0) for w in split_words(text)], np.int32)
        hit = np.zeros(len(words), bool)
        items: set[int] = set()
        for patterns in self.sets:
            starts, groups = patterns.find(words)
            for i in range(patterns.length if len(starts) else 0):
                hit[starts + i] = True
            for group in np.unique(groups).tolist():
                places = patterns.places[patterns.bounds[group]:patterns.bounds[group + 1]]
                items.update(np.searchsorted(self.ends, places, "right").tolist())
        return len(words), np.flatnonzero(hit).tolist(), sorted({self.names[i] for i in items} - {None})


_KIND = "struct<n_words:bigint,hits:array<int>,items:array<string>>"


def _scan(items: list[tuple[str | None, bytes]], window: int, text_col: str, out_col: str, again: bool):
    """Search each batch, and add to what an earlier block found if there was one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        benchmark = _Benchmark(items, window)
        for batch in batches:
            sizes, hits, names = [], [], []
            before = batch.column(out_col).to_pylist() if again else [None] * len(batch)
            for text, known in zip(as_bytes(batch.column(text_col)), before):
                size, hit, found = benchmark.search(text.tobytes())
                sizes.append(size)
                hits.append(sorted({*hit, *known["hits"]}) if known else hit)
                names.append(sorted({*found, *known["items"]}) if known else found)
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(names, pa.list_(pa.string()))], names=["n_words", "hits", "items"])

    return run


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = 10, out_col: str = "overlap") -> DataFrame:
    """Mark the words of each document that lie in a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item, or all words of a
    shorter one. Adds ``out_col`` (replacing a column of that name) with
    ``n_words``, ``hits`` (places of the words hit, in order) and ``items`` (ids
    of the items found, as sorted text); rows and other columns stay as they
    are. A null or empty text has no words; an item without words is never
    found. The words of an item without id are marked, but nothing is listed.

    The benchmark goes to the tasks in blocks of about ``BLOCK_BYTES``. If it
    has several, the documents are searched once per block and stored between.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.coalesce(F.col(item_text_col).cast("string"), F.lit("")).alias("text"))
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) or 1
    found = docs
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        patterns = [(x.item, x.text.encode()) for x in part.collect()]
        if block:
            found = stored(found, "searched").withColumnRenamed(out_col, "_before")
        searched = add_column(found, out_col, _KIND, _scan(patterns, window, text_col, "_before", block > 0))
        found = searched.drop("_before") if block else searched
    return found
