"""Align the tokens that two tokenizers cut the same texts into.

Both token sequences cover the same bytes. Places where tokens of both end cut them
into groups, and the two tokens that end there are linked. Most groups hold one token
on each side, equal in bytes. An array tells each id of the first vocabulary its equal
in the second, so these links are counted by id alone, in a vector as long as the
vocabulary. Only pairs from irregular groups are shuffled as pairs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.rows import add_column

# How the byte-level tokenizer splits a text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The fast encoder fails on very long runs of white space; texts with such runs go to the slower one.
LONG_GAP = re.compile(r"\s{100000}")

# White space before a space: words cannot be parted there.
_GAP = re.compile(r"\s ")
_WORD = re.compile(r" (\s*\S*(?:[^\S ]\s*\S*)*)")

# Different words that a task remembers between batches.
WORDS_KEPT = 300_000

ALIGNMENT = "struct<n_a: bigint, n_b: bigint, n_groups: bigint, groups: string, links: array<struct<a: int, b: int, times: int>>>"
_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])


def _byte_level() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes as: printable ones as themselves, others from U+0100 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [x for x in range(256) if x not in plain]
    return {**{chr(x): x for x in plain}, **{chr(256 + i): x for i, x in enumerate(rest)}}


def _spaced(text: str) -> list[str]:
    """``text`` cut at each space that follows a character other than white space."""
    return _WORD.findall(" " + text) if _GAP.search(text) else text.split(" ")


@dataclass(frozen=True)
class TokenizerPair:
    """The files of a byte-level BPE tokenizer (JSON) and a sentence-piece model, as tasks receive them."""

    byte_level: bytes
    pieces: bytes

    @classmethod
    def load(cls, byte_level_path: str, piece_path: str) -> "TokenizerPair":
        with open(byte_level_path, "rb") as a, open(piece_path, "rb") as b:
            return cls(a.read(), b.read())

    def open(self) -> "OpenPair":
        return OpenPair(self)


class OpenPair:
    """Both tokenizers, ready to encode, with the bytes of their tokens."""

    def __init__(self, files: TokenizerPair):
        import sentencepiece
        import tiktoken

        spec = json.loads(files.byte_level)
        special, codes = {x["id"] for x in spec["added_tokens"]}, _byte_level()
        ranks = {bytes(codes[c] for c in token): i for token, i in spec["model"]["vocab"].items() if i not in special}
        merged = [bytes(codes[c] for part in (pair.split(" ") if isinstance(pair, str) else pair) for c in part) for pair in spec["model"]["merges"]]
        if [ranks[x] for x in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("the byte-level vocabulary must be numbered in the order of its merges")
        self.files = files
        self.a = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        self.bytes_a = {i: token for token, i in ranks.items()}
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        size = max(self.bytes_a) + 1
        self.lengths = np.array([len(self.bytes_a.get(i, b"")) for i in range(size)]), np.array([len(x) for x in self.bytes_b])
        # Ids as the list of groups has them: inside a side, and at its end.
        self.written = [np.array([f"{i}{end}" for end in ends for i in range(len(x))], object) for x, ends in zip(self.lengths, (",|", ",;"))]
        # Whether no piece goes on after a space, so that words can be encoded one by one.
        self.by_word = not any("▁" in x.lstrip("▁") for x in names)
        self.words: dict[str, tuple | None] = {}

    def same(self) -> np.ndarray:
        """The second tokenizer's id of the same bytes for each id of the first, or -1."""
        ids = {token: i for i, token in reversed(list(enumerate(self.bytes_b))) if not (self.b.is_control(i) or self.b.is_unknown(i))}
        return np.array([ids.get(self.bytes_a.get(i), -1) for i in range(len(self.lengths[0]))])

    def _encode_a(self, texts: list[str]) -> list[list[int]]:
        if not any(len(x) >= 100_000 and LONG_GAP.search(x) for x in texts):
            return list(map(self.a.encode_ordinary, texts))
        import tokenizers

        patient = tokenizers.Tokenizer.from_buffer(self.files.byte_level)
        patient.encode_special_tokens = True
        return [patient.encode(x, add_special_tokens=False).ids for x in texts]

    def _cut(self, texts: list[str]) -> list[tuple | None]:
        """Token counts, written groups and linked ids of each text or word; None if the second tokenizer changed it.

        The texts are handled as one long one: where a text ends, tokens of both sides end.
        """
        ids = self._encode_a([" " + x for x in texts]), self.b.encode(texts, num_threads=1)
        sound = [b"".join(map(self.bytes_b.__getitem__, b)) == (" " + x).encode() for x, b in zip(texts, ids[1])]
        sizes = [np.array([len(x) for x in compress(side, sound)], np.int64) for side in ids]
        a, b = (np.fromiter(chain.from_iterable(compress(side, sound)), np.int64) for side in ids)
        ends_a, ends_b = self.lengths[0][a].cumsum(), self.lengths[1][b].cumsum()
        partner = np.searchsorted(ends_b, ends_a)
        last_a, last_b = ends_b[partner] == ends_a, np.zeros(len(b), bool)
        cut_a, cut_b = np.flatnonzero(last_a), partner[last_a]
        last_b[cut_b] = True
        # The tokens of each group side by side: a token comes after those of the other side up to its group.
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + np.append(0, cut_b + 1)[last_a.cumsum() - last_a]] = self.written[0][a + last_a * len(self.lengths[0])]
        written[np.arange(len(b)) + np.append(cut_a + 1, 0)[last_b.cumsum() - last_b]] = self.written[1][b + last_b * len(self.lengths[1])]
        written, links = written.tolist(), (a[cut_a] << 32 | b[cut_b]).tolist()
        ends = (sizes[0] + sizes[1]).cumsum().tolist()
        linked = np.searchsorted(cut_a, sizes[0].cumsum()).tolist()
        found = zip(*(x.tolist() for x in sizes), ("".join(written[i:j])[:-1] for i, j in zip([0, *ends], ends)), (tuple(links[i:j]) for i, j in zip([0, *linked], linked)))
        return [next(found) if x else None for x in sound]

    def align(self, texts: list[str | None]) -> list[tuple | None]:
        """Align each text word by word, with a memory for words; None for texts without tokens.

        Both tokenizers end a token before a space that follows another character.
        """
        split = [_spaced(x) if x and self.by_word else [x] for x in texts]
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        new = list({x for words in split for x in words if x} - self.words.keys())
        self.words.update(zip(new, self._cut(new)))
        out = []
        for text, words in zip(texts, split):
            found = [self.words.get(x) for x in words]
            if None in found:
                # An empty word, or one that was changed by itself: the whole text decides.
                found = self._cut([text]) if text else [None]
            n_a, n_b, groups, links = zip(*found) if found[0] else ((),) * 4
            out.append((sum(n_a), sum(n_b), ";".join(groups), [x for part in links for x in part]))
        return out


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair, text_col: str = "text", out_col: str = "alignment") -> DataFrame:
    """Add how the tokens of the two tokenizers lie over each whole text.

    ``out_col`` has ``n_a``, ``n_b``, ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2``)
    and ``links``: pairs of ids that end together, with how often they do. The first
    tokenizer reads a space before the text, as the second adds one itself. A text
    that is null or empty, or that one of them changes, has no tokens: zeros and an
    empty string. All rows and other columns stay; ``out_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizers.byte_level, tokenizers.pieces))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        pair = TokenizerPair(*shared.value).open()
        for batch in batches:
            found = pair.align(batch[text_col].to_pylist())
            ids, times = zip(*(np.unique(np.array(x[3], np.int64), return_counts=True) for x in found)) if found else ((), ())
            flat, offsets = np.concatenate([np.zeros(0, np.int64), *ids]), np.cumsum([0, *map(len, ids)])
            parts = (flat >> 32, flat & 0xFFFFFFFF, np.concatenate([np.zeros(0, np.int64), *times]))
            links = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in parts], fields=list(_LINK))
            yield pa.StructArray.from_arrays(
                [*(pa.array(x, pa.int64()) for x in ([x[0] for x in found], [x[1] for x in found], [len(x[3]) for x in found])),
                 pa.array([x[2] for x in found], pa.string()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), links)],
                ["n_a", "n_b", "n_groups", "groups", "links"])

    return add_column(docs.withColumn(text_col, F.col(text_col).cast("string")), out_col, ALIGNMENT, compute, rows=300)


def _links_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first id, second id and times of every link in a column of links."""
    flat = column.flatten()
    rows = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return rows, *(flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))


def count_links(links: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """How often each pair of ids is linked in all rows of ``links``, a table with that one column.

    Returns ``a``, ``b`` and ``count``. Of two linked tokens one ends with the bytes of
    the other, so there are never more pairs than the vocabularies have bytes.
    """
    shared = links.sparkSession.sparkContext.broadcast(tokenizers.open().same())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = shared.value
        counts = np.zeros(len(same), np.int64)

        def rows(a: np.ndarray, b: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(times, pa.int64())], ["a", "b", "count"])

        for batch in batches:
            _, a, b, times = _links_of(batch.column(0))
            regular = same[a] == b
            np.add.at(counts, a[regular], times[regular])
            pairs, where = np.unique(a[~regular] << 32 | b[~regular], return_inverse=True)
            yield rows(pairs >> 32, pairs & 0xFFFFFFFF, np.bincount(where, times[~regular], len(pairs)).astype(np.int64))
        met = np.flatnonzero(counts)
        yield rows(met, same[met], counts[met])

    return links.mapInArrow(run, "a int, b int, count long").groupBy("a", "b").agg(F.sum("count").alias("count"))


def score_links(docs: DataFrame, counts: DataFrame, links_col: str = "links") -> DataFrame:
    """Add what the corpus says of each row's links, given the ``counts`` of all pairs.

    ``n_links`` is their number, ``n_best`` how many are the most frequent of their
    second id, ties included, and ``count_sum`` the sum of their counts. The counts are
    sent to every task; :func:`count_links` says why there are never many.
    """
    table = counts.select("a", "b", "count").toPandas().sort_values(["a", "b"])
    a, b, count = (table[x].to_numpy(np.int64) for x in ("a", "b", "count"))
    most = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(most, b, count)
    shared = docs.sparkSession.sparkContext.broadcast((a << 32 | b, count, count == most[b]))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        pairs, count, best = shared.value
        for batch in batches:
            rows, a, b, times = _links_of(batch[links_col])
            at = np.searchsorted(pairs, a << 32 | b)
            sums = np.zeros((3, batch.num_rows), np.int64)
            for i, values in enumerate((times, times * best[at], times * count[at])):
                np.add.at(sums[i], rows, values)
            yield pa.StructArray.from_arrays([pa.array(x) for x in sums], ["n_links", "n_best", "count_sum"])

    return add_column(docs, "score", "struct<n_links: bigint, n_best: bigint, count_sum: bigint>", compute)
