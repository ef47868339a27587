"""Operators over documents, on small made-up rows with nulls, repeats, ties and clashing columns."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from termweights.llm import exact_dedup, packing, pieces, quality_rules, simhash, tokens
from termweights.llm.jobs import tokenizer_path

DOCS = "doc_id long, text string, lang string, source string, kept string, row string"


def documents():
    """Made-up texts: null, empty, blank and very long ones, copies that differ in case, and a repeated row."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    long = " ".join(word() for _ in range(6000))
    base = [word() for _ in range(120)]
    near = [*base]
    near[60] = "changed"
    texts = [
        None, "", "  \n\t ", "One Two", "one two", "ONE TWO", long, long + " end", " ".join(base), " ".join(near),
        "É x", "é x", "same line\nsame line\nsame line\nother | #", "a b c d a b c", "   gap   here\n\n\n end  ",
        " indented\nindented\nplain\r\nplain ",
    ]
    rows = [(i, t, "en" if i % 2 else None, "s", "k", "r") for i, t in enumerate(texts)]
    return [*rows, rows[8], (None, "one two", "en", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def lowered(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def test_exact_copies(docs, none):
    groups = defaultdict(list)
    for doc_id, text, *_ in documents():
        groups[lowered(text)].append(-1 if doc_id is None else doc_id)
    want = sorted(
        (-1 if d is None else d, max(groups[lowered(t)]), len(groups[lowered(t)]), hashlib.sha256(lowered(t).encode()).hexdigest())
        for d, t, *_ in documents()
    )
    found = exact_dedup.deduplicate(exact_dedup.land(docs)).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.keep_id, r.group_size, r.digest) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.drop_exact_copies(none).count() == 0


def test_later_deliveries_are_compared_with_earlier_ones(spark, scratch):
    shape, state = "doc_id long, text string", os.path.join(scratch, "state")
    first = [(5, "one"), (6, "two"), (7, "three")]
    second = [(1, "ONE"), (2, "new"), (3, "new"), (9, "two")]
    exact_dedup.deduplicate(exact_dedup.land(spark.createDataFrame(first, shape)), state).collect()
    found = exact_dedup.deduplicate(exact_dedup.land(spark.createDataFrame(second, shape)), state).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == [
        (1, 5, 2, False), (2, 3, 2, False), (3, 3, 2, True), (9, 9, 2, True)
    ]


def test_equal_digests_of_different_texts_stay_apart(spark, docs):
    # A digest of one letter makes nearly every text collide.
    from pyspark.sql import functions as F

    landed = exact_dedup.land(docs, digest=F.substring(F.sha2(exact_dedup.normalised("text"), 256), 1, 1))
    found = exact_dedup.deduplicate(landed).collect()
    assert sum(r.kept for r in found) == len({lowered(t) for _, t, *_ in documents()})


def test_near_copies(docs, none):
    prints = [simhash.fingerprint(t) & (1 << 64) - 1 for _, t, *_ in documents()]
    groups = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            if (a ^ b).bit_count() <= simhash.DISTANCE and groups[i] != groups[j]:
                groups = [groups[i] if g == groups[j] else g for g in groups]
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(groups))
    assert 8 in {r.doc_id for r in kept.collect()} or 9 in {r.doc_id for r in kept.collect()}
    assert simhash.drop_near_copies(none).count() == 0
    assert prints[0] == prints[1] == prints[2] == 0


def test_links_connect_crowded_keys_like_all_pairs(spark, scratch):
    from termweights.operators.graph import connected_components

    rng = random.Random(3)
    centres = [rng.getrandbits(63) for _ in range(4)]
    values = {c ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 4))) for c in centres for _ in range(150)}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "value long"), chunk=20)
    found = dict(connected_components(links, os.path.join(scratch, "links")).collect())
    array, left, want = np.array(sorted(values)), set(values), {}
    while left:
        group, todo = set(), [min(left)]
        while todo:
            at = todo.pop()
            near = {int(v) for v in array[np.bitwise_count(array ^ at) <= 4]} & left
            left -= near
            group |= near
            todo += near
        want |= {v: min(group) for v in group}
    assert {v: found.get(v, v) for v in values} == want


def test_packing_fills_sequences_and_keeps_every_token(docs, none):
    cut = packing.pieces(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), tokenizer_path(), 2, length=64)
    from pyspark.sql import functions as F

    placed = packing.pack(cut.select("doc_id", "piece", (F.octet_length("ids") / 4).cast("long").alias("length")), length=64)
    sequences = packing.sequences(cut, placed).collect()
    encode = tokens.encoder(tokens.read_vocabulary(tokenizer_path()))
    want = Counter(i for d, t, *_ in documents()[:-2] for i in [*encode(t or ""), 2])
    found = [np.frombuffer(r.ids, "<u4") for r in sequences]
    assert sum((Counter(ids.tolist()) for ids in found), Counter()) == want
    assert max(map(len, found)) <= 64 and len(found) <= sum(want.values()) // 64 + 2
    assert packing.pieces(none, tokenizer_path(), 2).count() == 0


def test_best_fit_takes_the_tightest_open_bin():
    bins, offsets = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 101, 500)
    open_bins: list[int] = []
    for size in sorted(sizes.tolist(), reverse=True):
        fitting = [room for room in open_bins if room >= size]
        room = min(fitting) if fitting else 100
        if fitting:
            open_bins.remove(room)
        open_bins.append(room - size)
    assert packing.best_fit(sizes, 100)[0].max() + 1 == len(open_bins)


def test_quality_rule_counts(docs, none):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    want = []
    for doc_id, text, *_ in documents():
        text = text or ""
        words = word.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if word.search(line)]
        want.append((-1 if doc_id is None else doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                     len(lines) - len(set(lines)), len(covered)))
    found = quality_rules.apply_rules(docs).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, *r[1:6]) for r in found) == sorted(want)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and r.kept <= (not r.base_failed) for r in found)
    assert quality_rules.apply_rules(none).count() == 0


def test_quality_limits_follow_the_usual_texts(spark):
    # Made-up prose, a table with few symbols, and a text that copies most of its lines.
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n))
    rows = [(i, "\n".join(prose(12) for _ in range(6)), "en", "s") for i in range(300)]
    rows += [(300, prose(80).replace(" ", " | ", 20), "en", "s"), (301, "\n".join([prose(60), *["ab cd"] * 9]), "en", "s")]
    found = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.where("NOT kept AND NOT base_failed").collect()} == {300, 301}


def test_sketches_and_not_the_least_distances_decide(spark, monkeypatch):
    from conftest import data_dir

    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    dropped = {r.doc_id for r in quality_rules.apply_rules(docs).where("NOT kept AND NOT base_failed").collect()}
    monkeypatch.setattr(quality_rules, "MEASURES", {m: (reach, least / 10) for m, (reach, least) in quality_rules.MEASURES.items()})
    assert dropped == {r.doc_id for r in quality_rules.apply_rules(docs).where("NOT kept AND NOT base_failed").collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet").collect()}
    assert not [i for i in dropped if labels.get(i) == 1] and len([i for i in dropped if labels.get(i) == 0]) > 250


def test_every_occurrence_of_a_word_drops_its_own_merges():
    model = pieces.PieceModel.load(tokenizer_path("piece_bpe_32k.model"))
    word = " information"
    ids = model.encode(["information" + word * 999] * 2, np.array([1, 2]), 3, 0.3)
    ways = set()
    for text in ids:
        assert model.decode(text.tolist()) == "information" + word * 999
        shown = b"|".join(model.pieces[i] for i in text.tolist()).split(b" ")[1:]
        ways |= set(shown)
    assert len(ways) > 8 and ids[0].tolist() != ids[1].tolist()


def test_texts_are_taken_in_portions():
    texts = ["é" * 3, None, "", "b" * 50, "c", "d" * 9, "e"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(7)), pa.array(range(7)), pa.array(texts)], ["doc_id", "key", "text"])
    parts = [part.column(2).to_pylist() for part in pieces.portions(iter([batch, batch.slice(0, 0), batch.slice(4)]), 10)]
    assert parts == [["ééé", None, ""], ["b" * 50], ["c", "d" * 9], ["e"], ["c", "d" * 9], ["e"]]


def test_sentence_pieces_decode_whatever_was_dropped(docs, none):
    import sentencepiece

    path = tokenizer_path("piece_bpe_32k.model")
    usual = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = {r.doc_id: r.ids for r in pieces.encode_documents(docs, path, rate=0).collect() if r.doc_id is not None}
    assert plain == {i: usual.encode(t or "") for i, t, *_ in documents() if i is not None}
    first, again, other = (
        {r.doc_id: (r.ids, r.restored) for r in pieces.encode_documents(docs, path, seed, 0.2).collect()} for seed in (1, 1, 2)
    )
    assert first == again and first != other and all(ok for _, ok in [*first.values(), *other.values()])
    assert pieces.encode_documents(none, path).count() == 0
    model = pieces.PieceModel.load(path)
    odd = ["▁ x", "   ", "\n a", "字𝄞", "a" * 200]
    assert [model.decode(ids.tolist()) for ids in model.encode(odd, np.zeros(5, int), 3, 0.3)] == odd


def test_token_ids_equal_those_of_the_tokenizer_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path())
    vocabulary = tokens.read_vocabulary(tokenizer_path())
    encode, plain = tokens.encoder(vocabulary, tokens.read_added(tokenizer_path())), tokens.encoder(vocabulary)
    texts = ["", "it's  a\n\n test", "a<|endoftext|> b <|endoftext|><|endoftext|>", "é　字 🙂 12x", *[t or "" for _, t, *_ in documents()]]
    for text in texts:
        assert encode(text) == library.encode(text, add_special_tokens=False).ids
    library.encode_special_tokens = True
    for text in texts:
        assert plain(text) == library.encode(text, add_special_tokens=False).ids
