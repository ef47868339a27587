"""Classifiers, page texts, conversations and the pipeline, on small made-up rows and held-out labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from termweights.llm import chat, html_text, jobs, language, quality, toxicity
from termweights.llm.block_index import BlockIndex
from termweights.llm.jobs import tokenizer_path


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def held_out_accuracy(spark, base, found, label):
    labels = spark.read.parquet(f"{base}/labels.parquet").dropDuplicates(["doc_id"])
    return found.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_toxic_documents(spark, base):
    assert held_out_accuracy(spark, base, jobs.toxic_documents(spark, base), "toxic") > 0.95


def test_document_quality(spark, base):
    assert held_out_accuracy(spark, base, jobs.document_quality(spark, base), "quality") > 0.95


def test_document_languages(spark, base):
    found = jobs.document_languages(spark, base).where("held_out").join(spark.read.parquet(f"{base}/documents.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_models_without_labels_and_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "en"), (1, "", None), (2, "123 !", "en"), (None, "x " * 50_000, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, None), (None, 1), (9, 7)], "doc_id long, label int")
    text = F.col("text")
    for scores in (
        docs.select(toxicity.fit(docs, labels).scorer()(text)["score"]),
        docs.select(quality.fit(docs, labels).scorer()(text)),
    ):
        assert all(0 <= r[0] <= 1 for r in scores.collect())
    found = docs.select(language.fit(docs).scorer()(text).alias("f")).select("f.*").collect()
    assert [r.lang for r in found] == ["und", "und", "und", "en"] and all(0 <= r.score <= 1 for r in found)
    empty = language.fit(docs.where("false"))
    assert {r[0] for r in docs.select(empty.scorer()(text)["lang"]).collect()} == {"und"}


def test_copies_of_toxic_examples_are_found_whatever_their_words(spark):
    # Made-up texts: no word occurs in two examples, and half of the labels are toxic.
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(9)) + " the end") for i in range(40)], "doc_id long, text string")
    model = toxicity.fit(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) label"))
    for r in docs.select("doc_id", model.scorer()(F.col("text")).alias("f")).select("doc_id", "f.*").collect():
        assert (r.score >= toxicity.TOXIC) == (r.doc_id % 2 == 1) and r.nearest[0] == r.doc_id


def test_marks_are_found_when_half_of_the_labels_are_toxic(spark):
    # Made-up texts with a made-up insult.
    docs = spark.createDataFrame([(i, f"some words {'zurgle' if i % 2 else 'garden'} {i}", i % 2) for i in range(200)], "doc_id long, text string, label int")
    assert any("zurgle".startswith(mark) for mark in toxicity.choose_terms(docs))


def test_block_index_finds_the_same_neighbours_as_all_cosines():
    rng = np.random.default_rng(5)
    dense = np.zeros((700, 300))
    for row in dense:
        # Two subjects with words of their own, some words that all use, and many rare ones.
        words = np.r_[rng.choice(20, 6), 20 + 20 * rng.integers(2) + rng.choice(20, 6), rng.choice(np.arange(60, 300), 4)]
        row[words[:rng.integers(1, 17)]] = rng.integers(1, 4)
    dense[5] = dense[600]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = BlockIndex.build(*np.nonzero(dense), dense[dense > 0], *dense.shape)
    assert (index.column >= 0).any() and (index.column < 0).any()
    texts = [(np.flatnonzero(row), row[row > 0]) for row in dense[::7]] + [(np.empty(0, int), np.empty(0))]
    for (terms, weights), (examples, found) in zip(texts, index.nearest(texts, 10)):
        cosines = np.round(dense[:, terms] @ weights, 6)
        want = [i for i in np.lexsort((np.arange(700), -cosines))[:10] if cosines[i] > 0]
        assert examples.tolist() == want and np.allclose(found, cosines[want])
    assert BlockIndex.build(*np.nonzero(np.zeros((0, 3))), np.empty(0), 0, 3).nearest(texts[:1], 10)[0][0].size == 0


def test_votes_become_probabilities():
    votes, labels = np.r_[np.full(90, 0.1), np.full(10, 0.3)], np.r_[np.zeros(90), np.ones(10)]
    slope, middle = toxicity.calibrate(votes, labels)
    assert 0.1 < middle < 0.3 and slope > 0
    assert toxicity.calibrate(votes, np.zeros(100))[1] > 0.3


def test_code_lengths_follow_escape_probabilities():
    import pandas as pd

    # " a" was seen three times and " b" once; "c" never.
    model = language.LanguageModel.build(pd.DataFrame(
        [("x", b"a", 3), ("x", b"b", 1), ("x", b" a", 3), ("x", b" b", 1)], columns=["lang", "gram", "n"]
    ))
    assert model.code_length(b" a")[0] == pytest.approx(-np.log2(3 / 6))
    assert model.code_length(b" c")[0] == pytest.approx(2 * -np.log2(2 / 6) + 8)


ARTICLE = "<h1>Title &amp; more</h1><p>First <b>bold</b>\n text<br>goes on.<p>Second &lt;p&gt; &#233;nd.</p>"
ASIDES = [
    "<nav><ul><li><a href='/x'>Menu</a></li></ul></nav>", "<header><p>Site name</p></header>", "<aside><p>Side</p></aside>",
    "<div class='cookie-notice'><p>We use cookies</p></div>", "<form><p>Search</p><input name=q></form>",
    "<script>var t='</p><p>no';</script>", "<style>p{}</style>", "<!-- <p>hidden</p> -->", "<footer><p>&copy; all</p></footer>",
    "<div id=comments><div class=comment><p>A reader says much, much more than all of the article's own text does.</p></div></div>",
]


def test_page_texts(spark):
    page = lambda body: f"<!DOCTYPE html><html><head><title>T</title></head><body>{''.join(ASIDES[:5])}{body}{''.join(ASIDES[5:])}</body></html>"
    pages = [
        (1, "http://a.example/1", page(f"<div class='post-12 body'>{ARTICLE}</div>")),
        (2, "http://a.example/2", page("<div class='post-7 body'><p>Short.</p></div><div class=other><p>Not in the article's place at all.</p></div>")),
        (3, "http://a.example/3", page(f"<div class='post-3 body'>{ARTICLE}{ARTICLE}</div>")),
        (4, None, None), (4, "", ""), (5, "http://b.example", "just text"),
    ]
    found = html_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string"))
    text = "Title & more\nFirst bold text goes on.\nSecond <p> énd."
    assert sorted((r.page_id, r.text) for r in found.collect()) == [
        (1, text), (2, "Short."), (3, f"{text}\n{text}"), (4, ""), (4, ""), (5, "just text")
    ]
    assert html_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_articles_are_read_whatever_stands_around_them():
    # Made-up pages whose names only look like those of sidebars, comments or searches.
    text = "Title & more\nFirst bold text goes on.\nSecond <p> énd."
    for page in (
        f"<div class='wrap has-sidebar'><article>{ARTICLE}</article></div>", f"<body class=no-sidebar><div class='no-sidebar'>{ARTICLE}</div>",
        f"<article id='comment-on-the-budget'>{ARTICLE}</article>", f"<article data-id='share-12'>{ARTICLE}</article>",
        f"<div class=category-search>{ARTICLE}</div>", f"<form><nav>Menu</nav><article>{ARTICLE}</article></form>",
        f"<article>{ARTICLE}</article><aside><article><p>Teaser</p></article></aside>",
        f"<article>{ARTICLE}</article><div class=comment-list><article class='comment-body'>{'A long reply. ' * 50}</article></div>",
        f"<div class=post>{ARTICLE}</div><div id=comments><article>{'A long reply. ' * 50}</article></div>",
    ):
        assert html_text.main_text(page) == text


def slow_text(html):
    """The text of an article element by the standard library's parser, block by block."""
    from html.parser import HTMLParser

    class Reader(HTMLParser):
        inside, parts = False, [""]

        def handle_starttag(self, tag, attributes):
            self.inside |= tag == "article"
            self.parts = [*self.parts, ""] if tag not in html_text.INLINE else [*self.parts[:-1], self.parts[-1] + " " * (tag == "br")]

        def handle_endtag(self, tag):
            self.inside &= tag != "article"
            self.parts = [*self.parts, ""] if tag not in html_text.INLINE else self.parts

        def handle_data(self, data):
            self.parts[-1] += data if self.inside else ""

    reader = Reader()
    reader.feed(html)
    return "\n".join(" ".join(part.split()) for part in reader.parts if part.strip())


def test_pages_equal_those_of_a_plain_parser(spark):
    base = data_dir("sf0.001")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{base}/pages.parquet").collect()}
    found = {r.page_id: (r.text, r.n_chars) for r in jobs.page_texts(spark, base).collect()}
    assert found == {i: (slow_text(html or ""), len(slow_text(html or ""))) for i, html in pages.items()}


def test_open_tags_take_time_in_proportion():
    import time

    for piece in ("<div><b>x", "<a href='x", "<script", "<ul><li>x", "</div><p>x"):
        took = []
        for count in (4_000, 32_000):
            start = time.process_time()
            html_text.main_text(piece * count)
            took.append(time.process_time() - start)
        # Eight times the length; sixty-four times the time would be the square.
        assert took[1] < 24 * took[0] + 0.5


def test_headline_and_lead_outside_the_content_box_stay():
    long = "All the rest of the story. " * 40
    page = f"<body><article><h1>Head</h1><p>Lead.</p><div class=content><p>{long}</p></div></article><p>Else</p></body>"
    text = f"Head\nLead.\n{long.strip()}"
    assert html_text.main_text(page) == text
    assert html_text.main_text(page, "/body/article/div.content") == text


def test_conversations_share_first_turns_and_come_back(spark):
    # Made-up turns with control strings of this and other templates inside.
    odd = "<|assistant|> \\ <|end|> </s>[INST] <\\| x"
    talks = {
        1: [("user", "hi"), ("assistant", "hello"), ("user", "a")], 2: [("user", "hi"), ("assistant", "hello"), ("user", "b")],
        3: [("user", "hi"), ("assistant", "hello")], 4: [("user", "hi"), ("assistant", odd), ("as|sis\\tant", odd)],
        5: [(None, None)], 6: [("user", "hi"), ("assistant", "hello"), ("user", "a")],
    }
    rows = [(c, i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    shape = "conv_id long, turn long, role string, text string"
    tree = chat.build_tree(spark.createDataFrame(rows[::-1], shape), tokenizer_path())
    nodes = {bytes(r.node): r for r in tree.nodes.collect()}
    assert len(nodes) == len({tuple(turns[:i + 1]) for turns in talks.values() for i in range(len(turns))})
    order = sorted(nodes.values(), key=lambda r: r.start)
    assert [r.start for r in order] == np.cumsum([0, *[r.length for r in order]])[:-1].tolist()
    paths = {}
    for r in sorted(tree.paths.collect(), key=lambda r: r.depth):
        paths.setdefault(r.conv_id, []).append(nodes[bytes(r.node)])
    for path in paths.values():
        seen = set()
        for node in path:
            assert node.position == len(seen)
            seen |= set(range(node.start, node.start + node.length))
            assert seen == {i for span in node.attends for i in range(span.start, span.end)}
    found = {r.conv_id: r for r in chat.digests(tree, tokenizer_path()).collect()}
    import hashlib

    for conv_id, turns in talks.items():
        said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        learned = "".join(text for role, text in turns if role == "assistant")
        assert found[conv_id].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert found[conv_id].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert found[conv_id].n_turns == len(turns) and found[conv_id].loss_chars == len(learned)
    assert chat.digests(chat.build_tree(spark.createDataFrame([], shape), tokenizer_path()), tokenizer_path()).count() == 0


def test_two_heaviest_columns_are_those_of_a_stable_sort():
    import numpy as np

    from termweights.llm.block_index import two_heaviest

    rows = np.random.default_rng(3).integers(0, 4, (200, 6)).astype(np.float32)
    before = rows.copy()
    assert np.array_equal(np.stack(two_heaviest(rows), axis=1), np.argsort(-before, axis=1, kind="stable")[:, :2])
    assert np.array_equal(rows, before)
