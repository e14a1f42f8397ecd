"""Operators that compare or count documents across the corpus, on small odd rows."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from portolan.llm import simhash
from portolan.llm.components import components
from portolan.llm.mixing import fit_budget, mix_sources
from portolan.llm.simhash import near_duplicates
from portolan.llm.warc import captures, read_archives, write_archives
from tests.llm.corpus import TEXTS, documents, prose


def _print(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block", [simhash.BLOCK, 3])
def test_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    base = prose(7, 400).split()
    # A family of texts that differ from each other in a few words.
    texts = [*TEXTS, *(" ".join([*base[:i], "changed", *base[i + 1:]]) for i in range(0, 200, 5))]
    prints = [_print(x) for x in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    got = near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["print"] % 2**64 for r in got] == prints
    assert [r.component for r in got] == group
    assert near_duplicates(documents(spark).limit(0)).count() == 0
    assert near_duplicates(documents(spark, ["a b", "a b", None], [1, None, 1])).select("component").distinct().count() == 2


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(60, 50), (50, 60), (70, 70)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50}


def test_budget_is_met_exactly_where_it_can_be():
    sizes, counts = np.array([3, 5, 700, 9000]), np.array([40, 40, 10, 3])
    # 7 cannot be made of 3 and 5; 20,000 is 280 more than the nearest sum of these documents.
    for budget, short in ((0, 0), (7, 1), (8, 0), (1000, 0), (20_000, 280)):
        taken = fit_budget(sizes, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert budget - (sizes * taken).sum() == short


def test_mixing(spark):
    rows = [(i, "w " * (i % 7), (None, "a", "b", "ß")[i % 4]) for i in range(400)] + [(400, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs)
    per = {r.source: r for r in mixed.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    assert per.keys() == {None, "a", "b", "ß"} and all(abs(r.taken - r.target) <= 1 for r in per.values())
    assert abs(sum(r.target for r in per.values()) - 1.5 * sum(r["size"] for r in per.values())) < 1e-6
    assert all(r.target <= 2 * r["size"] for r in per.values())
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(documents(spark, TEXTS[:4], [1, 1, None, None])).count() == 4


def test_archives_round_trip(spark, scratch):
    html = ["<p>é</p>\r\n\r\nWARC/1.1\r\n", "same", None, "same", "", "x" * 100_000, "same"]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://site/{i} a\r\nX: y", x) for i, x in enumerate(html)], "page_id long, url string, html string")
    write_archives(pages, f"{scratch}/warc", least_bytes=1, date="2024-01-01T00:00:00Z")
    found = {int(r.metadata.fields["page-id"]): r for r in captures(read_archives(spark, f"{scratch}/warc")).collect()}
    assert sorted(found) == list(range(len(html)))
    for i, text in enumerate(html):
        body, response = (text or "").encode(), found[i].response
        assert response.digest == base64.b32encode(hashlib.sha1(body).digest()).decode() and response.length == len(body)
        assert response.type == ("revisit" if i in (1, 3) else "response")
        assert response.refers_to == (found[6].id if i in (1, 3) else None)
        assert i in (1, 3) or bytes(response.payload) == body
        assert found[i].request.type == "request"
