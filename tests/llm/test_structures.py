"""Tokens of two tokenizers, web pages and conversations, on small rows made up for these tests."""

from __future__ import annotations

import itertools
import os
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from portolan.llm import wrappers
from portolan.llm.alignment import TokenizerPair, align_tokens, count_links, score_links
from portolan.llm.conversations import COSTS, cheapest_edits, repair_conversations, repair_reports
from portolan.llm.wrappers import Element, extract_articles, page_wrapper, read_page
from tests.llm.corpus import TEXTS, documents


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def test_tokens_line_up_as_both_tokenizers_cut_them(spark, files):
    texts = [*TEXTS, "<|endoftext|> </s> <s>", "a  b\n c \n", " x ", "▁ changed", "中文 text 😀", " " * 150_000 + "x", "the cat the cat the"]
    first, second = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    want, pairs = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        b = second.encode(text) if text else None
        if not text or "▁" in text:
            want.append(("", []))
            continue
        # Ends of tokens in bytes; a character cut into byte tokens ends with the last of them.
        level, places = {v: k for k, v in first.get_vocab().items()}, []
        places.append(list(itertools.accumulate(len(level[i]) for i in a.ids)))
        places.append(list(itertools.accumulate(1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()) for i in b)))
        cuts = sorted(set(places[0]) & set(places[1]))
        groups = [([], []) for _ in cuts]
        for side, ids in enumerate((a.ids, b)):
            for i, at in zip(ids, places[side]):
                groups[bisect_left(cuts, at)][side].append(i)
        links = [(x[-1], y[-1]) for x, y in groups]
        pairs.update(links)
        want.append((";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups), links))
    most = defaultdict(int)
    for (_, b), n in pairs.items():
        most[b] = max(most[b], n)

    pair = TokenizerPair.load(*files)
    docs = align_tokens(documents(spark, texts), pair).select("doc_id", "overlap", "alignment.*").cache()
    counts = count_links(docs.select("links"), pair)
    assert {(r.a, r.b): r["count"] for r in counts.collect()} == pairs
    got = score_links(docs, counts).orderBy("doc_id").collect()
    assert [r.groups for r in got] == [x for x, _ in want]
    assert [tuple(r.score) for r in got] == [(len(x), sum(pairs[i] == most[i[1]] for i in x), sum(pairs[i] for i in x)) for _, x in want]
    assert all(r.n_groups == r.score.n_links and r.overlap == "old" for r in got)


def test_alignment_of_no_rows(spark, files):
    pair = TokenizerPair.load(*files)
    docs = align_tokens(documents(spark).limit(0), pair).select("alignment.*")
    assert score_links(docs, count_links(docs.select("links"), pair)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T{n}</title><style>p{{}}</style></head><body>
<header class="site"><h1>The Site</h1><a href="/">home</a></header><div id="cookie-notice">We use cookies {n}</div>
<nav><ul><li><a href=x>Menu {n}</a></li></ul></nav>{before}
<article><header><h2>Title {n} &amp; more</h2><p>by someone {n}</p></header>
<p>First <b>bold</b>
 text&nbsp;{n}<br>goes on<p>Second {n} &lt;b&gt;{more}<div class="ad-box">Buy {n}</div><form>Name {n}<input></form></article>
<aside>Side {n}</aside><section class="comments"><article><p>I disagree {n}</p></article></section>
<script>var a = "<p>no {n}</p>";</script><footer>Foot {n}</footer></body></html>"""


def test_article_text_of_full_pages(spark):
    more = ["", "<ul><li>one<li>two</ul>", "<h3>Part</h3><p>x<h3>Part two</h3><p>y"]
    extra = ["", "", "\n\none\n\ntwo", "\n\nPart\n\nx\n\nPart two\n\ny"]
    rows = [(i, f"https://A.example/{i}", PAGE.format(n=i, before="<p>Subscribe now</p>" * (i % 2), more=more[i % 3]), "s", 1) for i in range(9)]
    rows += [(20, None, None, "s", 1), (21, "https://a.example", "", "s", 1), (22, "not a url", "<p>Alone", "s", 1), (23, "http://c.example/", "<div>One<div>Two</div>", "s", 1), (9, *rows[0][1:])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, paths int").repartition(4)
    found = extract_articles(pages)
    assert found.columns == [*pages.columns, "article"]
    got = {r.page_id: r.article for r in found.collect()}
    want = {i: f"Title {i} & more\n\nFirst bold text {i} goes on\n\nSecond {i} <b>" + extra[1 + i % 3] for i in range(9)}
    assert got == {**want, 9: want[0], 20: "", 21: "", 22: "Alone", 23: "One\n\nTwo"}
    assert extract_articles(pages.limit(0)).count() == 0


def test_wrappers_joined_by_host_when_too_large_to_send(spark, monkeypatch):
    pages = spark.createDataFrame([(i, f"http://h{i % 3}/", f"<main><p>Text {i}</main>") for i in range(12)], "page_id long, url string, html string")
    want = sorted(map(str, extract_articles(pages).collect()))
    monkeypatch.setattr(wrappers, "SENT_BYTES", 0)
    assert sorted(map(str, extract_articles(pages).collect())) == want and "Text 11" in want[3]


def test_wrapper_has_optional_and_repeated_parts():
    pages = ["<div><h1>A</h1><p>x</p><p>y</p></div><i>same</i>", "<div><h1>B</h1></div><i>same</i>", "<div><h1>A</h1><p>x</p><hr><ul>z</ul><p>y</p></div><i>same</i>"]
    found = []
    for order in itertools.permutations(pages):
        whole = page_wrapper(read_page(order[0]))
        for page in order[1:]:
            whole.align(page_wrapper(read_page(page)))
        found.append(Element.unpack(whole.pack()).expression())
    assert found[0] == "same div(h1(#) (p(#)? ul(z)?)+)" and len(set(found)) == 1


def _least_audit(turns):
    """Cost and letters of the best edits, by trying every state at every turn, costs and letters compared together."""
    following, added = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}), (2, 2, 3, 2)
    rest = {0: (0, ""), 3: (0, ""), 2: (2, "I"), 1: (4, "II")}
    for initial, must_go, broken in reversed(turns):
        here = {}
        for state in range(4):
            options = [(3 + rest[state][0], "D" + rest[state][1])]
            if not must_go:
                options.append((2 + broken + rest[added[state]][0], "R" + rest[added[state]][1]))
                if initial in following[state]:
                    to = following[state][initial]
                    options.append((broken + rest[to][0], "K" + rest[to][1]))
            here[state] = min(options)
        for _ in range(4):
            here = {q: min(here[q], (2 + here[added[q]][0], "I" + here[added[q]][1])) for q in range(4)}
        rest = here
    return rest[0]


def test_cheapest_edits_of_all_short_conversations():
    kinds = [("s", False, 0), ("u", False, 0), ("a", False, 0), ("u", False, 1), ("a", False, 1), (" ", False, 0), ("u", True, 0)]
    marks = [0, 1, 2, 5, 6, 3, 8]
    for size in range(6):
        for chosen in itertools.product(range(len(kinds)), repeat=size):
            turns = [kinds[i] for i in chosen]
            edits = cheapest_edits(bytes(marks[i] for i in chosen))
            kept = (x for x in turns)
            cost = sum(COSTS[letter] + (letter != "I" and next(kept)[2] * (letter != "D")) for letter, _ in edits)
            assert (cost, "".join(letter for letter, _ in edits)) == _least_audit(turns)


def test_repaired_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Yes"), (2, None, None, None), (3, 5, "system", "Be kind."),
            (None, 0, "user", "Alone?"), *((4, i, ("user", "assistant")[i % 2], f"Turn {i % 50}.") for i in range(200)), *[(5, 1, "user", "Again.")] * 30]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("piece", F.lit("theirs")).repartition(5)
    reports = [{r.conversation: r for r in repair_reports(repair_conversations(turns, piece=piece)).collect()} for piece in (4096, 7)]
    assert reports[0] == reports[1]
    one, two, three, four, five = (reports[0][i] for i in range(1, 6))
    assert (one.gaps, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (1, 1, 1, 1, 4, "KDK")
    assert (two.gaps, two.blank, two.cost, two.audit) == (0, 1, 3, "D")
    assert (three.illegal, three.cost, three.audit) == (0, 3, "D")
    assert (four.gaps, four.duplicate, four.audit) == (0, 150, "K" * 50 + "D" * 150)
    assert (five.duplicate, five.cost) == (29, 29 * 3 + 2) and reports[0][None].audit == "IK"[::-1]
    assert repair_conversations(turns.limit(0)).count() == 0
