"""Near-duplicate documents by 64-bit similarity fingerprints.

Fingerprints are compared as a ring of eight segments of eight bits. If two of
them differ in at most three bits, then from some segment on every chain of
neighbours keeps within its share of the three: the first two segments are
equal, and of the next two at least one is. Fingerprints meet on these three
segments, longer chains are checked next, and only then all bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.components import components
from portolan.llm.rows import as_bytes, numbered, stored

SEGMENTS, SEGMENT_BITS, MOST_BITS = 8, 8, 3
#: Fingerprints of one key that are compared in one go; larger groups are compared block by block.
BLOCK = 4096
#: Keyed fingerprints in a shard, on average.
SHARD_ROWS = 200_000

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """The bits that are set in over half of the hashes of all word shingles of ``text``."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = (np.cumsum([len(w) for w in words]) + np.arange(len(words))).tolist()
    starts = [0, *(x + 1 for x in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, ends[min(shingle, len(words)) - 1:])], np.uint64)
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.tobytes(), shingle) for x in as_bytes(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["row", "doc_id", "print"])

    return run


def _within_budget(differ: np.ndarray) -> np.ndarray:
    """Places of the differences that pass the chain budgets from some segment on, then the full check."""
    parts = np.bitwise_count(np.ascontiguousarray(differ).view(np.uint8).reshape(-1, SEGMENTS))
    passed = np.zeros(len(parts), bool)
    for start in range(SEGMENTS):
        chain, within = 0, True
        for length in range(1, SEGMENTS):
            chain = chain + parts[:, (start + length - 1) % SEGMENTS]
            within = within & (chain * SEGMENTS <= length * MOST_BITS)
        passed |= within
    near = np.flatnonzero(passed)
    return near[np.bitwise_count(differ[near]) <= MOST_BITS]


def link_cells(cells: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is near within each cell, at most one per member.

    ``cells`` is sorted. Returns the places of both ends.
    """
    parent = np.arange(len(cells))

    def root(x: np.ndarray) -> np.ndarray:
        while True:
            up = parent[x]
            if (up == x).all():
                return x
            parent[x] = parent[up]
            x = up

    left = np.arange(len(cells) - 1)
    apart = 1
    while len(left := left[left + apart < len(cells)]) and len(left := left[cells[left] == cells[left + apart]]):
        differ = prints[left] ^ prints[left + apart]
        close = left[np.bitwise_count(differ) <= 2 * SEGMENTS] if len(left) > 1 << 16 else left
        near = close[_within_budget(prints[close] ^ prints[close + apart])]
        if len(near):
            a, b = root(near), root(near + apart)
            for x, y in zip(a[a != b].tolist(), b[a != b].tolist()):
                while parent[x] != x:
                    x = parent[x]
                while parent[y] != y:
                    y = parent[y]
                parent[max(x, y)] = min(x, y)
        apart += 1
    every = np.arange(len(cells))
    top = root(every)
    return every[top != every], top[top != every]


def _links(table: pa.Table) -> pa.Table:
    table = table.sort_by([("key", "ascending"), ("cell", "ascending"), ("first", "ascending")])
    key, cell = table.column("key").to_numpy(), table.column("cell").to_numpy()
    cells = np.cumsum(np.concatenate(([0], (key[1:] != key[:-1]) | (cell[1:] != cell[:-1]))))
    a, b = link_cells(cells, table.column("print").to_numpy().view(np.uint64))
    first = table.column("first").to_numpy()
    return pa.table({"a": first[a], "b": first[b]})


def _keys() -> F.Column:
    """Two neighbouring segments and one of the next two, for each start in the ring."""
    part = [F.shiftrightunsigned("print", i * SEGMENT_BITS).bitwiseAND(F.lit(255)) for i in range(SEGMENTS)]
    keys = []
    for i in range(SEGMENTS):
        for skip in (2, 3):
            chosen = [part[(i + j) % SEGMENTS] for j in (0, 1, skip)]
            keys.append(F.lit(2 * i + skip - 2) * (1 << 24) + chosen[0] * (1 << 16) + chosen[1] * (1 << 8) + chosen[2])
    return F.array(*keys)


def near_links(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints with at most three differing bits.

    ``prints`` has a distinct ``print`` per row and a long ``first`` that names it.
    """
    key = Window.partitionBy("key")
    keyed = prints.select("print", "first", F.explode(_keys()).alias("key")) \
        .select("*", F.count("*").over(key).alias("size"), F.row_number().over(key.orderBy("first")).alias("nth")).where("size > 1")
    # A group of several blocks is compared in cells, one for each two blocks.
    block = F.floor((F.col("nth") - 1) / BLOCK)
    others = F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / BLOCK))
    cells = keyed.select("key", "print", "first", F.explode(F.transform(others, lambda x: F.least(x, block) * (1 << 31) + F.greatest(x, block))).alias("cell"))
    shards = max(1, -(-prints.count() * 2 * SEGMENTS // SHARD_ROWS))
    return cells.groupBy(F.pmod(F.xxhash64("key", "cell"), F.lit(shards)).alias("shard")).applyInArrow(_links, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by at most three differing bits.

    Words are what stands between blanks, with A to Z in lower case; a text of
    fewer than ``shingle`` words is one shingle, and a null or empty text has
    fingerprint zero and is linked like any other. Returns ``doc_id``, ``row``
    (the document's number, the id itself where ids are unique), ``print`` (the
    fingerprint as a long) and ``component``, the smallest row of the group.
    Repeated rows are documents of their own. Other columns are ignored.
    """
    rows = stored(numbered(docs, id_col, text_col).mapInArrow(_fingerprints(shingle), f"row long, doc_id {dict(docs.dtypes)[id_col]}, print long"), "fingerprints")
    classes = stored(rows.groupBy("print").agg(F.min("row").alias("first")), "classes")
    linked = components(near_links(classes))
    named = stored(classes.join(linked, classes["first"] == linked["node"], "left").select("print", F.coalesce("component", "first").alias("component")), "groups")
    return rows.join(named, "print").select("doc_id", "row", "print", "component")
