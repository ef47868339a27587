"""Golden tests on tiny corpora whose expected values follow from the formulas by hand."""

from __future__ import annotations

import gzip
import math
import os

import pytest

from termweights.operators import ranking, text
from termweights.operators.weights import Weights, check_idf_sum, check_tf_sums
from termweights.sources import corpus, stages, tsv

GOLDEN = [
    ("d1.txt", "The cat sat on the mat.\nThe cat ran!"),
    ("d2.txt", "A dog and a cat; DOG, dog."),
    ("d3.txt", "Mat 42"),
    ("d4.txt", "It is the"),
    ("d5.txt", ""),
]

EXPECTED = {
    ("d1.txt", "cat"): (2, 5, 0.4, 1.529395, 0.611758),
    ("d1.txt", "mat"): (1, 5, 0.2, 1.455287, 0.291057),
    ("d1.txt", "ran"): (1, 5, 0.2, 2.708050, 0.541610),
    ("d1.txt", "sat"): (1, 5, 0.2, 2.708050, 0.541610),
    ("d2.txt", "cat"): (1, 4, 0.25, 1.529395, 0.382349),
    ("d2.txt", "dog"): (3, 4, 0.75, 1.386294, 1.039721),
    ("d3.txt", "42"): (1, 2, 0.5, 1.791759, 0.895880),
    ("d3.txt", "mat"): (1, 2, 0.5, 1.455287, 0.727644),
}


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id string, line string")


def weights_of(spark, rows, **options):
    return Weights(text.analyze(docs(spark, rows), **options))


def test_golden_table(spark):
    w = weights_of(spark, GOLDEN)
    assert w.size.collect()[0]["n_docs"] == 3
    counts = {(r.doc_id, r.term): r.f for r in w.counts.collect()}
    totals = {r.doc_id: r.total for r in w.totals.collect()}
    tfs = {(r.doc_id, r.term): r.tf for r in w.tf.collect()}
    idfs = {r.term: r.idf for r in w.idf.collect()}
    tfidfs = {(r.doc_id, r.term): r.tfidf for r in w.tfidf.collect()}
    assert set(counts) == set(EXPECTED) == set(tfs) == set(tfidfs)
    for (doc, term), (f, total, tf, idf, tfidf) in EXPECTED.items():
        assert counts[(doc, term)] == f
        assert totals[doc] == total
        assert round(tfs[(doc, term)], 6) == tf
        assert round(idfs[term], 6) == idf
        assert round(tfidfs[(doc, term)], 6) == tfidf
    assert idfs["cat"] == pytest.approx(math.log(3 / (0.4 + 0.25)))


def test_invariants(spark):
    w = weights_of(spark, GOLDEN)
    assert all(r.ok for r in check_tf_sums(w.tf).collect())
    audit = check_idf_sum(w.idf, w.size).collect()[0]
    assert audit.ok and audit.n_docs == 3 and audit.n_terms == 6
    assert all(r.idf >= 0 for r in w.idf.collect())


def test_splitting_lines_changes_nothing(spark):
    whole = weights_of(spark, [("d", "alpha beta\ngamma alpha")]).counts
    split = weights_of(spark, [("d", "alpha beta"), ("d", "gamma alpha")]).counts
    assert sorted(whole.collect()) == sorted(split.collect())


@pytest.mark.parametrize(
    "line,tokens",
    [
        ("I’d go", ["i", "d", "go"]),
        ("The THE the", []),
        ("it's its IT", ["s"]),
        ("this that as at not", ["this", "that", "as", "at", "not"]),
        ("3.14 foo_bar e-mail", ["3", "14", "foo", "bar", "e", "mail"]),
        ("café Straße niño", ["caf", "stra", "e", "ni", "o"]),
        ("İSTANBUL", ["i", "stanbul"]),
        ("x\ty\r\nz", ["x", "y", "z"]),
        ("日本語", []),
        ("", []),
        (None, []),
    ],
)
def test_tokens(spark, line, tokens):
    got = text.analyze(docs(spark, [("d", line)])).collect()
    assert [r.term for r in got] == tokens


def test_ranking(spark):
    w = weights_of(spark, GOLDEN)
    by_count = ranking.top_terms(w.counts, 2).collect()
    by_tfidf = ranking.top_terms_by_tfidf(w.tfidf, 2).collect()
    as_lists = lambda rows: {d: [r.term for r in sorted(rows, key=lambda r: r.rank) if r.doc_id == d]
                             for d in ("d1.txt", "d2.txt", "d3.txt")}
    assert as_lists(by_count) == {"d1.txt": ["cat", "mat"], "d2.txt": ["dog", "cat"], "d3.txt": ["42", "mat"]}
    assert as_lists(by_tfidf) == {"d1.txt": ["cat", "ran"], "d2.txt": ["dog", "cat"], "d3.txt": ["42", "mat"]}
    assert ranking.top_terms(w.counts, 5).count() == 8
    assert ranking.top_terms(w.counts, 0).count() == 0
    assert ranking.top_terms(w.counts, -1).count() == 0


@pytest.mark.parametrize("rows", [[], [("d4.txt", "It is the")]])
def test_empty_corpora(spark, rows):
    w = weights_of(spark, rows)
    for table in (w.counts, w.totals, w.tf, w.idf, w.tfidf, ranking.top_terms(w.counts)):
        assert table.count() == 0
    assert w.size.collect()[0]["n_docs"] == 0


def test_term_in_every_document_scores_zero(spark):
    w = weights_of(spark, [("a", "x"), ("b", "x x")])
    assert [r.idf for r in w.idf.collect()] == [0.0]
    assert sorted(r.tfidf for r in w.tfidf.collect()) == [0.0, 0.0]


def test_single_document(spark):
    w = weights_of(spark, [("a", "x y")])
    assert {round(r.idf, 6) for r in w.idf.collect()} == {0.693147}
    assert {round(r.tfidf, 6) for r in w.tfidf.collect()} == {0.346574}


def test_file_source(spark, scratch):
    folder = os.path.join(scratch, "files")
    os.makedirs(os.path.join(folder, "sub"))
    contents = {
        "a b%.txt": b"x y\rz\r\nw\n",
        "p+q.txt": b"plus",
        "bad.txt": b"ab\xffcd",
        "bom.txt": b"\xef\xbb\xbfhello",
        "_h.txt": b"hidden",
        ".h": b"hidden",
        "empty.txt": b"",
    }
    for name, data in contents.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    with open(os.path.join(folder, "z.txt.gz"), "wb") as fh:
        fh.write(gzip.compress(b"zip"))
    got = text.analyze(corpus.read_corpus(spark, folder + "/*")).collect()
    by_doc: dict[str, list[str]] = {}
    for r in got:
        by_doc.setdefault(r.doc_id, []).append(r.term)
    assert by_doc == {
        "a b%.txt": ["x", "y", "z", "w"],
        "p+q.txt": ["plus"],
        "bad.txt": ["ab", "cd"],
        "bom.txt": ["hello"],
        "z.txt.gz": ["zip"],
    }


def test_saved_lines_parse(spark, scratch):
    folder = os.path.join(scratch, "step1", "tfraw")
    os.makedirs(folder)
    lines = ["cat\td1.txt\t2", "  dog\td2.txt\t3\t", "007\td3.txt\t1", "null\td3.txt\t1", "", "d1.txt\t5", "a\tb\tc\td"]
    with open(os.path.join(folder, "tfraw-r-00000"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    got = sorted(tuple(r) for r in stages.read_table(spark, folder, "term_counts").collect())
    assert got == [("007", "d3.txt", 1), ("cat", "d1.txt", 2), ("dog", "d2.txt", 3), ("null", "d3.txt", 1)]
    with open(os.path.join(folder, "tfraw-r-00001"), "w") as fh:
        fh.write("cat\td1.txt\tx\n")
    with pytest.raises(Exception, match="unparsable"):
        stages.read_table(spark, folder, "term_counts").collect()


def test_written_numbers_and_ids(spark):
    df = spark.createDataFrame([('q"x', "t", 0.0005), ("d", "u", 1.0)], "doc_id string, term string, tfidf double")
    assert sorted(r.line for r in tsv.table_lines(df, "tfidf").collect()) == ["d\tu\t1.0", 'q"x\tt\t5.0E-4']
    bad = spark.createDataFrame([("a\tb", "t", 1.0)], "doc_id string, term string, tfidf double")
    with pytest.raises(Exception, match="tab-separated"):
        tsv.table_lines(bad, "tfidf").collect()
