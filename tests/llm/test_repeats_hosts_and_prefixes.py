"""Periodic runs, trust between hosts and prefix tries against brute-force versions, on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from termweights.llm import host_trust, prefix_trie, repeats
from termweights.llm.jobs import run_report
from termweights.llm.radix_tree import AllChildren, PlacedChildren, RadixTree, SortedChildren


def slow_runs(words):
    """Every run, found by comparing all words with those ``q`` further on, for every ``q``."""
    found = set()
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[start:end + q]
            shorter = any(all(a == b for a, b in zip(run, run[p:])) for p in range(1, q))
            if end > start and len(run) >= max(6, 4 * q) and not shorter:
                found.add((start, len(run), q))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_texts(rng, count):
    """Made-up texts of few different words, half of which repeat a stretch."""
    for _ in range(count):
        words = rng.choices("abcd"[:rng.randint(1, 4)], k=rng.randint(0, 60))
        if words and rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randint(1, 12)
            words = words[:start] + [words[min(start + i % period, len(words) - 1)] for i in range(len(words) - start)]
        yield words


def test_runs_equal_those_of_the_slow_search():
    rng = random.Random(1)
    for _ in range(300):
        texts = list(repetitive_texts(rng, rng.randint(1, 5)))
        codes = np.array([ord(w) for words in texts for w in words], np.int32)
        found = repeats.find_runs(codes, np.array([len(words) for words in texts]))
        assert found == [slow_runs(words) for words in texts]


def test_wavelet_tree_finds_the_next_value():
    rng = np.random.default_rng(2)
    values = rng.permutation(200)
    first = rng.integers(0, 200, 500)
    last = first + rng.integers(0, 200 - first + 1)
    bound = rng.integers(0, 300, 500)
    want = [min((v for v in values[a:b] if v >= c), default=-1) for a, b, c in zip(first, last, bound)]
    assert repeats.WaveletTree(values).successor(first, last, bound).tolist() == want


def test_texts_without_repeats(spark):
    texts = [None, "", " \t ", "x " * 50_000, "go on\x1c go on\x1c go on", "a b a b a b a b c", "a b a b a b a b c"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "one", None)], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in repeats.periodic_runs(docs).collect()}
    assert [found[i].collapsed for i in (0, 1, 2, 3, 5, 6, None)] == ["", "", "", "x", "a b c", "a b c", "one"]
    assert found[3].runs[0].asDict() == {"start": 0, "length": 50_000, "period": 1}
    longest = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_report(docs).collect()}
    assert longest[5] == (1, 0, 8, 2, 4000) and longest[0] == (0, None, None, None, None)
    assert repeats.periodic_runs(docs.where("false")).count() == 0


RULES = [("org", "/", "allow"), ("bad.org", "/x", "block"), ("evil", "/", "block")]


def test_rules_and_links_decide_pages(spark):
    link = lambda *hosts: "".join(f"<a class=x href='https://{host}/p?q'>go</a>" for host in hosts) + "<a href='/own'>own</a>"
    pages = [
        (1, "http://A.ORG/x", link("friend.net", "unsure.net")), (2, "http://sub.bad.org/xy?u=http://z", None), (3, "https://bad.org/y#/x", ""),
        (4, "http://friend.net/", link("far.net")), (5, "http://far.net", ""), (6, "http://spammy.net/a", link("www.evil", "www.evil", "far.net")),
        (7, "http://www.evil/a", ""), (8, "no address", ""), (9, None, None), (9, None, None), (10, "http://org", ""), (11, "http://xorg/", ""),
        (12, "http://unsure.net/", link("spammy.net")),
    ]
    frame = spark.createDataFrame([(*page, "clash") for page in pages], "page_id long, url string, html string, host string")
    found = {r.page_id: r for r in host_trust.judge_pages(frame, RULES).collect()}
    assert {i: (r.host, r.path, r.rule, r.verdict) for i, r in found.items()} == {
        1: ("a.org", "/x", "org/", "allow"), 2: ("sub.bad.org", "/xy", "bad.org/x", "block"), 3: ("bad.org", "/y", "org/", "allow"),
        4: ("friend.net", "/", None, "allow"), 5: ("far.net", "", None, "allow"), 6: ("spammy.net", "/a", None, "block"),
        7: ("www.evil", "/a", "evil/", "block"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"), 10: ("org", "", None, "allow"),
        11: ("xorg", "/", None, "allow"), 12: ("unsure.net", "/", None, "block" if found[12].distrust > found[12].trust else "allow"),
    }
    assert host_trust.judge_pages(frame.where("false"), RULES).count() == 0
    assert host_trust.judge_pages(frame, []).where("verdict = 'block'").count() == 0


def test_trust_equals_the_solution_of_the_linear_system(spark):
    rng = np.random.default_rng(3)
    size = 12
    n = rng.integers(0, 4, (size, size)) * (rng.random((size, size)) < 0.3)
    np.fill_diagonal(n, 0)
    seeds = rng.random((size, 2)) * (rng.random((size, 2)) < 0.5)
    rows = [(f"h{i}", float(a), float(b)) for i, (a, b) in enumerate(seeds)]
    links = [(f"h{i}", f"h{j}", int(n[i, j])) for i, j in zip(*np.nonzero(n))]
    found = host_trust.spread_trust(
        spark.createDataFrame(rows, "host string, trust double, distrust double"), spark.createDataFrame(links, "src string, dst string, n long"), error=0.02
    )
    found = {r.host: (r.trust, r.distrust) for r in found.collect()}
    for kind, matrix in enumerate((n, n.T)):
        shares = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        want = np.linalg.solve(np.eye(size) - 0.85 * shares.T, 0.15 * seeds[:, kind])
        have = [found.get(f"h{i}", (0.0, 0.0))[kind] for i in range(size)]
        assert np.abs(have - want).sum() <= 0.02 * seeds.sum()


def test_radix_tree_lists_whole_ids_in_order():
    rng = random.Random(4)
    ids = [bytes([a, b]) for a in range(60) for b in (0, 1, 255)]
    keys = [b"".join(rng.choices(ids, k=rng.randint(0, 4))) for _ in range(3000)]
    tree = RadixTree()
    for i, key in enumerate(keys):
        tree.add(key, i)
    want, stored = {key[:i] for key in keys for i in range(0, len(key) + 1, 2)}, defaultdict(list)
    for i, key in enumerate(keys):
        stored[key].append(i)
    seen, path = [], []
    for depth, last, values in tree.aligned(2):
        path[max(depth - 1, 0):] = [last] if depth else []
        seen.append(b"".join(path))
        assert (values or []) == stored.get(seen[-1], [])
    assert seen == sorted(want)
    assert isinstance(tree.root.children, AllChildren)
    layouts = []
    children = SortedChildren()
    for byte in range(0, 250, 5):
        children = children.put(byte, byte)
        layouts.append((type(children), len(list(children.items()))))
    assert layouts[15] == (SortedChildren, 16) and layouts[16] == (PlacedChildren, 17) and layouts[48] == (AllChildren, 49)


@pytest.mark.parametrize("batch", ["2", "10000"])
def test_trie_figures_equal_those_of_all_prefixes(spark, batch):
    # Made-up turns; some conversations are equal, some begin others, and one has more turns than the rest together.
    rng = random.Random(5)
    talks = {i: [(rng.choice(["user", None]), rng.choice(["a", "bcé", None])) for _ in range(rng.randint(1, 5))] for i in range(60)}
    talks |= {i: [("user", "a"), ("user", "bcé")] for i in range(60, 80)} | {90: [("user", "x")] * 90}
    rows = [(i, turn or None, role, text, "clash") for i, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows + [(None, 1, "user", "a", "")], "conv_id long, turn long, role string, text string, depth string")
    members = defaultdict(list)
    for i, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple((role or "", text or "") for role, text in turns[:depth])].append(i)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, inside in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(inside) - 1) * len(path[-1][1]) if path else 0
    want = sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p], [i for i in m if len(talks[i]) == len(p)])
        for p, m in members.items()
    )
    names = ["spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.adaptive.coalescePartitions.enabled"]
    before = [spark.conf.get(name) for name in names]
    try:
        # Small batches over many partitions, so that nodes are put together from parts.
        for name, value in zip(names, (batch, "false")):
            spark.conf.set(name, value)
        trie = prefix_trie.build_trie(prefix_trie.gather(frame))
        nodes, ends = prefix_trie.with_parents(trie.nodes).collect(), sorted(trie.ends.collect(), key=lambda r: r.unit)
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    ending = defaultdict(list)
    for r in ends:
        ending[bytes(r.node)] += r.conv_ids
    assert sorted(
        (r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved, ending[bytes(r.node)])
        for r in nodes
    ) == want
    assert prefix_trie.build_trie(prefix_trie.gather(frame.where("false"))).nodes.count() == 0
