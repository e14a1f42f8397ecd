"""Finding passages that occur earlier in a corpus, for any kind of token.

A window is a fixed number of consecutive tokens of one document. To compare
windows across a corpus without shuffling all of them, each window is filed
under an anchor: the least hash among the short token runs inside it. Equal
windows have equal anchors, and neighbouring windows mostly share one, so a
stretch of windows travels as one small record.

Equal hashes only bring stretches together. What counts as repeated is always
decided by an index of the tokens themselves (the ``search`` argument), over
shards of bounded size:

1. Each task files its stretches. Those that repeat within one batch are
   searched at once, so a large group of copies leaves a record per batch.
2. Records meet by anchor. Stretches of equal hash go to the shard of the first
   of them; a large group is split, and each part gets the first one too.
3. Where one anchor has different stretches, they may still share windows, and
   the first of each kind go to one shard. If there are too many, they are filed
   again under longer anchors, at last each window under its own hash. Their
   tokens are cut out along with those for the shards, so that whole texts move
   no more often for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.hashing import Stretches, mix, sliding_min
from portolan.llm.rows import as_bytes, stored

#: Windows handled at once, so that a very long text needs no more memory.
CHUNK = 1 << 18
#: Different stretches of one anchor that a shard takes together.
CROWD = 8_000
#: Copies that a shard takes together, and windows of their first text.
COPIES, SPAN = 256, 4096
#: Tokens in a shard, on average.
SHARD_TOKENS = 400_000

FILED = "anchor long, segment long, row long, part int, start int, windows int, seen boolean"


@dataclass(frozen=True)
class Tokens:
    """How a text is compared.

    ``symbols`` turns its bytes into one number per token, of type ``kind``;
    ``codes`` spreads these over 64 bits for hashing. ``window`` tokens make a
    window, whose anchor is the least hash of ``gram`` consecutive tokens.
    """

    symbols: Callable[[np.ndarray], np.ndarray]
    codes: Callable[[np.ndarray], np.ndarray]
    kind: type
    window: int
    gram: int


#: Tokens of a text from a place on.
Part = tuple[int, np.ndarray]

#: Given a shard's token sequences in document order and the window length, tell for
#: each window, sequence after sequence, whether it came earlier.
Search = Callable[[list[np.ndarray], int], np.ndarray]


def _stretches(codes: np.ndarray, tokens: Tokens) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, hash of the text, first window and number of windows of each stretch.

    A stretch holds the consecutive windows whose anchor is at the same place.
    """
    places = np.uint64(2 * CHUNK - 1)
    for low in range(0, len(codes) - tokens.window + 1, CHUNK):
        hashes = Stretches(codes[low:low + CHUNK + tokens.window - 1])
        grams = hashes.every(tokens.gram)
        # The low bits hold the place, so that the first of equal hashes is the least.
        least = sliding_min((grams & ~places) | np.arange(len(grams), dtype=np.uint64), tokens.window - tokens.gram + 1)
        starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        counts = np.diff(np.append(starts, len(least)))
        yield grams[least[starts] & places], hashes.of(starts, starts + counts + tokens.window - 1), starts + low, counts


def _repeats_in_batch(segment: np.ndarray, rows: np.ndarray, start: np.ndarray, count: np.ndarray, part: np.ndarray,
                      parts: list[Part], tokens: Tokens, search: Search) -> np.ndarray:
    """Which stretches an index finds earlier in the batch over their whole length; the first of each kind is left out."""
    seen = np.zeros(len(segment), bool)
    order = np.lexsort((start, rows, segment))
    heads = np.flatnonzero(np.concatenate(([True], segment[order[1:]] != segment[order[:-1]])))
    sizes = np.diff(np.append(heads, len(order)))
    heads, sizes = heads[sizes > 1], sizes[sizes > 1]
    if not len(heads):
        return seen
    within = lambda counts: np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    groups = -(-sizes // COPIES)
    # Each group of copies, and the first one once more for each further group.
    nth = within(sizes)
    item = np.concatenate((order[np.repeat(heads, sizes) + nth], order[np.repeat(heads, groups - 1)]))
    first = order[np.concatenate((np.repeat(heads, sizes), np.repeat(heads, groups - 1)))]
    group = np.concatenate((nth // COPIES, within(groups - 1) + 1)).astype(np.uint64)
    shards = -(-int(count[item].sum() + len(item) * tokens.window) // SHARD_TOKENS)
    shard = mix(rows[first].astype(np.uint64) + mix((start[first] // SPAN).astype(np.uint64) + mix(group + np.uint64(1)))) % np.uint64(shards)
    by_shard = np.lexsort((start[item], rows[item], shard))
    for chosen in np.split(item[by_shard], np.flatnonzero(np.diff(shard[by_shard])) + 1):
        fresh = np.concatenate(([True], (part[chosen[1:]] != part[chosen[:-1]]) | (start[chosen[1:]] != start[chosen[:-1]] + count[chosen[:-1]])))
        begins = np.flatnonzero(fresh)
        ends = np.append(begins[1:], len(chosen)) - 1
        texts = []
        for x, y in zip(chosen[begins].tolist(), chosen[ends].tolist()):
            offset, symbols = parts[part[x]]
            texts.append(symbols[start[x] - offset:start[y] + count[y] + tokens.window - 1 - offset])
        earlier = search(texts, tokens.window)
        seen[chosen] |= np.logical_and.reduceat(earlier, np.cumsum(count[chosen]) - count[chosen])
    seen[order[heads]] = False
    return seen


def _filed(rows: list[int], parts: list[Part], found: list[tuple[np.ndarray, ...]], owners: list[int], tokens: Tokens, search: Search) -> pa.RecordBatch:
    """Records of one batch; those that repeat in it are marked seen and spread evenly."""
    anchor, segment, start, count = (np.concatenate(x) for x in zip(*found))
    part = np.repeat(owners, [len(x[0]) for x in found])
    row = np.array(rows, np.int64)[part]
    seen = _repeats_in_batch(segment, row, start, count, part, parts, tokens, search)
    alone = mix(segment + mix(row.astype(np.uint64) + mix(start.astype(np.uint64))))
    return pa.RecordBatch.from_arrays([
        pa.array(np.where(seen, alone, anchor).view(np.int64)), pa.array(segment.view(np.int64)), pa.array(row),
        pa.array(np.array([x[0] for x in parts], np.int32)[part]),
        pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(seen),
    ], names=["anchor", "segment", "row", "part", "start", "windows", "seen"])


def _begins(batch: pa.RecordBatch) -> list[int]:
    """Where each text begins in its document; without a column ``part`` they are whole."""
    return batch.column("part").to_pylist() if "part" in batch.schema.names else [0] * batch.num_rows


def _file(tokens: Tokens, search: Search):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, found, owners = [], [], []
            for i, (begin, data) in enumerate(zip(_begins(batch), as_bytes(batch.column("text")))):
                symbols = tokens.symbols(data)
                parts.append((begin, symbols))
                for anchor, segment, start, count in _stretches(tokens.codes(symbols), tokens):
                    found.append((anchor, segment, start + begin, count))
                    owners.append(i)
            if found:
                yield _filed(batch.column("row").to_pylist(), parts, found, owners, tokens, search)

    return run


def _met(filed: DataFrame) -> DataFrame:
    """Records that may repeat, with the places where they meet others.

    ``homes`` names these places: one for the copies of a text, and one for the
    different texts of an anchor, unless it is ``crowded``.
    """
    anchor = Window.partitionBy("anchor")
    copies = Window.partitionBy("anchor", "segment").orderBy("row", "start")
    every = copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = filed.select(
        "*", F.count("*").over(anchor).alias("crowd"),
        (F.min("segment").over(anchor) != F.max("segment").over(anchor)).alias("mixed"),
    ).where("crowd > 1 OR seen").select(
        "*", F.row_number().over(copies).alias("nth"), F.count("*").over(every).alias("size"),
        F.first("row").over(every).alias("first_row"), F.floor(F.first("start").over(every) / SPAN).alias("first_span"))
    home = lambda group: F.xxhash64("first_row", "first_span", group.cast("long"))
    groups = F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / COPIES))
    none = F.array().cast("array<bigint>")
    mixed = F.col("mixed") & (F.col("nth") == 1)
    return met.select(
        "row", "part", "start", "windows", "seen", (mixed & (F.col("crowd") > CROWD)).alias("crowded"),
        F.concat(
            F.when(F.col("size") == 1, none).when(F.col("nth") == 1, F.transform(groups, home)).otherwise(F.array(home(F.floor((F.col("nth") - 1) / COPIES)))),
            F.when(mixed & (F.col("crowd") <= CROWD), F.array(F.xxhash64("anchor"))).otherwise(none),
        ).alias("homes"))


def _fetch(tokens: Tokens):
    """Cut the tokens of the wanted windows out of their texts; neighbours for one shard stay in one piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, rows, starts, cuts = [], [], [], []
            for row, part, data, wanted in zip(batch.column("row").to_pylist(), _begins(batch), as_bytes(batch.column("text")), batch.column("wanted")):
                symbols = tokens.symbols(data)
                shard, start, windows = (wanted.values.field(x).to_numpy() for x in ("shard", "start", "windows"))
                order = np.lexsort((start, shard))
                shard, start, end = shard[order], start[order], (start + windows)[order]
                # The same stretch may be wanted twice; different ones never overlap.
                begins = np.flatnonzero(np.concatenate(([True], (shard[1:] != shard[:-1]) | (start[1:] > end[:-1]))))
                ends = end[np.append(begins[1:], len(end)) - 1]
                for s, low, high in zip(shard[begins].tolist(), start[begins].tolist(), ends.tolist()):
                    shards.append(s)
                    rows.append(row)
                    starts.append(low)
                    cuts.append(symbols[low - part:high - part + tokens.window - 1].tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(shards, pa.int64()), pa.array(rows, pa.int64()), pa.array(starts, pa.int32()), pa.array(cuts, pa.binary())],
                names=["shard", "row", "start", "symbols"])

    return run


def _fetched(texts: DataFrame, wanted: DataFrame, tokens: Tokens) -> DataFrame:
    """Tokens of the ``wanted`` windows (``shard``, ``row``, ``part``, ``start``, ``windows``)."""
    keys = [x for x in texts.columns if x != "text"]
    lists = wanted.groupBy(keys).agg(F.collect_list(F.struct("shard", "start", "windows")).alias("wanted"))
    return texts.join(lists, keys).mapInArrow(_fetch(tokens), "shard long, row long, start int, symbols binary")


def _in_shard(search: Search, tokens: Tokens):
    window = tokens.window

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("row", "ascending"), ("start", "ascending")]).combine_chunks()
        texts = [np.frombuffer(x, tokens.kind) for x in table.column("symbols").to_pylist()]
        earlier = search(texts, window)
        counts = np.array([len(x) - window + 1 for x in texts])
        first = np.repeat(table.column("start").to_numpy() - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        hit = np.flatnonzero(earlier)
        rows = np.repeat(table.column("row").to_numpy(), counts)[hit]
        starts = first[hit]
        fresh = np.flatnonzero(np.concatenate(([True], (rows[1:] != rows[:-1]) | (starts[1:] != starts[:-1] + 1)))) if len(hit) else hit
        return pa.table({"row": pa.array(rows[fresh], pa.int64()), "start": pa.array(starts[fresh].astype(np.int32)), "windows": pa.array(np.diff(np.append(fresh, len(hit))).astype(np.int32))})

    return run


def _earlier(texts: DataFrame, tokens: Tokens, search: Search) -> DataFrame:
    """Runs as in :func:`earlier_windows`, for whole texts or for parts of them (``row``, ``part``, ``text``)."""
    met = stored(_met(texts.mapInArrow(_file(tokens, search), FILED)), "repeats")
    total, crowded = met.agg(F.sum(F.size("homes") * (F.col("windows") + tokens.window)), F.max("crowded")).first()
    runs = met.where("seen").select("row", "start", "windows")
    if not total and not crowded:
        return runs
    shard = F.pmod("home", F.lit(max(1, -(-(total or 0) // SHARD_TOKENS))))
    wanted = met.select("row", "part", "start", "windows", F.explode("homes").alias("home")).withColumn("shard", shard)
    found = _fetched(texts, wanted, tokens).groupBy("shard").applyInArrow(_in_shard(search, tokens), "row long, start int, windows int")
    if not crowded:
        return runs.unionByName(stored(found, "found"))
    # Both fetches are in one query, so that Spark moves the texts once for the two.
    pieces = _fetched(texts, met.where("crowded").withColumn("shard", F.col("row")), tokens).select("row", "start", "symbols")
    both = stored(found.unionByName(pieces, allowMissingColumns=True), "found")
    again = both.where("symbols IS NOT NULL").select("row", F.col("start").alias("part"), F.col("symbols").alias("text"))
    kind = tokens.kind
    finer = replace(tokens, symbols=lambda x: np.frombuffer(x.tobytes(), kind), gram=min(3 * tokens.gram, tokens.window))
    return runs.unionByName(both.where("symbols IS NULL").select("row", "start", "windows")).unionByName(_earlier(again, finer, search))


def earlier_windows(rows: DataFrame, tokens: Tokens, search: Search) -> DataFrame:
    """Windows that start earlier too, as runs: ``row``, ``start`` (first window), ``windows`` (how many).

    ``rows`` has a unique long ``row`` that gives the document order, and ``text``.
    """
    return _earlier(rows.select("row", "text"), tokens, search)


def covered(size: int, runs: list[dict] | None, window: int) -> np.ndarray:
    """Which of ``size`` tokens lie inside a listed window."""
    steps = np.zeros(size + 1, np.int64)
    for run in runs or ():
        steps[run["start"]] += 1
        steps[run["start"] + run["windows"] + window - 1] -= 1
    return np.cumsum(steps[:-1]) > 0


def with_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Each document with the list of its runs (null if it has none)."""
    lists = runs.groupBy("row").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    return rows.join(lists, "row", "left")
