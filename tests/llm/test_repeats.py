"""Repeated passages and strings against a plain scan in document order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from portolan.llm import repeats
from portolan.llm.substring_dedup import remove_repeated_passages, search_words, word_codes
from portolan.llm.suffix_array import suffix_array
from portolan.llm.suffix_dedup import remove_repeated_strings, search_bytes
from tests.llm.corpus import TEXTS, documents, prose


def _kept(texts, window, split):
    seen, out = set(), []
    for text in texts:
        tokens = split((text or "").encode())
        gone = np.zeros(len(tokens), bool)
        for i in range(len(tokens) - window + 1):
            key = tuple(tokens[i:i + window])
            gone[i:i + window] |= key in seen
            seen.add(key)
        out.append((len(tokens), int(gone.sum()), [t for t, g in zip(tokens, gone) if not g]))
    return out


@pytest.mark.parametrize("crowd, copies", [(repeats.CROWD, repeats.COPIES), (1, 1)])
def test_passages_and_strings(spark, monkeypatch, crowd, copies):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "COPIES", copies)
    docs = documents(spark)
    got = [tuple(r) for r in remove_repeated_passages(docs, window=5).orderBy("doc_id").collect()]
    assert got == [(i, n, g, b" ".join(k).decode()) for i, (n, g, k) in enumerate(_kept(TEXTS, 5, bytes.split))]
    got = [(r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in remove_repeated_strings(docs, window=30).orderBy("doc_id").collect()]
    assert got == [(i, n, g, bytes(k)) for i, (n, g, k) in enumerate(_kept(TEXTS, 30, list))]


def test_crowded_anchors_move_no_more_documents(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = documents(spark)
    docs = docs.mapInArrow(noted, docs.schema)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    counts = []
    try:
        for crowd in (repeats.CROWD, 1):
            monkeypatch.setattr(repeats, "CROWD", crowd)
            before = read.value
            remove_repeated_strings(docs, window=30).collect()
            counts.append(read.value - before)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert counts[0] == counts[1] > 0


def test_repeated_and_missing_ids_stay_apart(spark):
    docs = documents(spark, [TEXTS[0], TEXTS[0], TEXTS[0], None], [4, 4, None, None])
    removed = sorted(r.n_removed for r in remove_repeated_passages(docs, window=5).collect())
    assert removed == [0, 0, 80, 80]
    assert remove_repeated_passages(docs.limit(0)).count() == remove_repeated_strings(docs.limit(0)).count() == 0


@pytest.mark.parametrize("copies, shard", [(repeats.COPIES, repeats.SHARD_TOKENS), (2, 100), (1, 10)])
def test_copies_within_a_batch(monkeypatch, copies, shard):
    monkeypatch.setattr(repeats, "COPIES", copies)
    monkeypatch.setattr(repeats, "SHARD_TOKENS", shard)
    kind = repeats.Tokens(symbols=word_codes, codes=lambda x: x, kind=np.uint64, window=5, gram=3)
    texts = [prose(i % 4, 40) + " " + prose(50 + i, 9) for i in range(30)] + [prose(70, 8) * 9]
    batch = pa.RecordBatch.from_pydict({"row": list(range(len(texts))), "text": texts})
    met, repeated = set(), 0
    for record in next(repeats._file(kind, search_words)(iter([batch]))).to_pylist():
        words = tuple(texts[record["row"]].split()[record["start"]:record["start"] + record["windows"] + 4])
        assert record["seen"] == (words in met)
        met.add(words)
        repeated += record["seen"]
    assert repeated > 26


tokens = st.lists(st.lists(st.integers(0, 2), min_size=3, max_size=25), min_size=1, max_size=5)


@settings(max_examples=60, deadline=None)
@given(texts=tokens)
def test_shard_searches(texts):
    seen, expected = set(), []
    for text in texts:
        for i in range(len(text) - 2):
            expected.append(tuple(text[i:i + 3]) in seen)
            seen.add(tuple(text[i:i + 3]))
    assert search_words([np.array(x, np.uint64) for x in texts], 3).tolist() == expected
    assert search_bytes([np.array(x, np.uint8) for x in texts], 3).tolist() == expected
    joined = np.array([y + 1 for x in texts for y in x])
    assert suffix_array(joined).tolist() == sorted(range(len(joined)), key=lambda i: joined[i:].tolist())
