"""Corpus, document and vocabulary profiles built on the weight tables.

Line-level figures (rows, nulls, tokens) are computed per row with array sizes
instead of exploding, and then summed per document, so a document's text is
never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweights.functions.text import DEFAULT_STOPWORDS, non_ascii_count, token_array
from termweights.operators.ranking import top_per_group
from termweights.operators.weights import Weights, doc_totals, term_counts, tf


def line_stats(corpus: DataFrame, stopwords: Iterable[str] = DEFAULT_STOPWORDS) -> DataFrame:
    """Per-row figures: ``n_tokens`` (all tokens) and ``n_terms`` (stopwords removed)."""
    words = sorted(set(stopwords))
    tokens = token_array("line")
    kept = F.filter(tokens, lambda t: ~t.isin(words)) if words else tokens
    return corpus.withColumn("n_tokens", F.size(tokens)).withColumn("n_terms", F.size(kept))


def vocabulary_stats(w: Weights) -> DataFrame:
    """``(term, df, occurrences, tf_sum, idf)``: one profile row per corpus term."""
    per_term = tf(w.counts, keep_f=True).groupBy("term").agg(
        F.count(F.lit(1)).alias("df"),
        F.sum("f").cast("bigint").alias("occurrences"),
        F.sum("tf").alias("tf_sum"),
    )
    sized = per_term.crossJoin(F.broadcast(w.size)).where("tf_sum > 0 AND n_docs > 0")
    return sized.select("term", "df", "occurrences", "tf_sum", F.log(F.col("n_docs") / F.col("tf_sum")).alias("idf"))


def hapax_terms(counts: DataFrame) -> DataFrame:
    """``(term, doc_id)``: terms that occur exactly once in the whole corpus."""
    return (
        counts.groupBy("term")
        .agg(F.sum("f").alias("occurrences"), F.min("doc_id").alias("doc_id"))
        .where(F.col("occurrences") == 1)
        .select("term", "doc_id")
    )


def doc_profile(corpus: DataFrame, counts: DataFrame) -> DataFrame:
    """``(doc_id, n_files, n_rows, n_null_lines, n_tokens, total, distinct_terms)`` per document.

    ``corpus`` must carry ``file_path``. Documents without terms get zeros.
    """
    per_file = (
        line_stats(corpus)
        .groupBy("doc_id", "file_path")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("line").isNull()).alias("n_null_lines"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    per_doc = per_file.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_null_lines").cast("bigint").alias("n_null_lines"),
        F.sum("n_tokens").cast("bigint").alias("n_tokens"),
    )
    per_doc_terms = counts.groupBy("doc_id").agg(
        F.sum("f").cast("bigint").alias("total"), F.count(F.lit(1)).alias("distinct_terms")
    )
    return per_doc.join(per_doc_terms, "doc_id", "left").select(
        "doc_id", "n_files", "n_rows", "n_null_lines", "n_tokens",
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("distinct_terms", F.lit(0)).cast("bigint").alias("distinct_terms"),
    )


def empty_documents(corpus: DataFrame, totals: DataFrame) -> DataFrame:
    """``(doc_id, n_rows, n_tokens)``: documents read that keep no term."""
    per_doc = line_stats(corpus).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("n_tokens").cast("bigint").alias("n_tokens")
    )
    return per_doc.join(totals.select("doc_id"), "doc_id", "left_anti")


def corpus_summary(corpus: DataFrame, w: Weights) -> DataFrame:
    """One row ``(n_rows, n_docs_read, n_docs, n_tokens, n_terms, vocabulary)``."""
    rows = line_stats(corpus).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce(F.sum("n_terms"), F.lit(0)).cast("bigint").alias("n_terms"),
    )
    docs_read = corpus.select("doc_id").distinct().agg(F.count(F.lit(1)).alias("n_docs_read"))
    # Grouping the counts (not a bare distinct) keeps this branch on the shared counts shuffle.
    vocabulary = (
        w.counts.groupBy("term").agg(F.sum("f").alias("occurrences")).where(F.col("occurrences") > 0)
        .agg(F.count(F.lit(1)).alias("vocabulary"))
    )
    return (
        rows.crossJoin(docs_read).crossJoin(w.size).crossJoin(vocabulary)
        .select("n_rows", "n_docs_read", "n_docs", "n_tokens", "n_terms", "vocabulary")
    )


def non_ascii_loss(corpus: DataFrame) -> DataFrame:
    """``(doc_id, n_chars, n_non_ascii, n_lines_non_ascii)`` for documents with non-ASCII text."""
    stats = corpus.where(F.col("line").isNotNull()).select(
        "doc_id", F.char_length("line").alias("n_chars"), non_ascii_count("line").alias("n_non_ascii")
    )
    return (
        stats.groupBy("doc_id")
        .agg(
            F.sum("n_chars").cast("bigint").alias("n_chars"),
            F.sum("n_non_ascii").cast("bigint").alias("n_non_ascii"),
            F.count_if(F.col("n_non_ascii") > 0).alias("n_lines_non_ascii"),
        )
        .where(F.col("n_non_ascii") > 0)
    )


def power_of_two_floor(value: str) -> F.Column:
    """Largest power of two not above a positive integer column, exact for every long."""
    guess = F.pow(F.lit(2), F.floor(F.log2(F.col(value)))).cast("bigint")
    guess = F.when(guess > F.col(value), F.shiftright(guess, 1)).otherwise(guess)
    return F.when(F.shiftleft(guess, 1) <= F.col(value), F.shiftleft(guess, 1)).otherwise(guess)


def doc_length_histogram(totals: DataFrame) -> DataFrame:
    """``(bucket_low, n_docs, terms)``: documents by term count in power-of-two buckets."""
    return (
        totals.select(power_of_two_floor("total").alias("bucket_low"), "total")
        .groupBy("bucket_low")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum("total").cast("bigint").alias("terms"))
    )


def doc_vector_norms(tfidf_table: DataFrame) -> DataFrame:
    """``(doc_id, n_terms, l2_norm)``: Euclidean length of each document's tfidf vector."""
    return tfidf_table.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_terms"), F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("l2_norm")
    )


def sparse_vectors(tfidf_table: DataFrame) -> DataFrame:
    """``(doc_id, terms, weights, norm)``: each document's weights as one sparse vector row."""
    pairs = tfidf_table.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("term", "tfidf"))).alias("pairs"),
        F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm"),
    )
    return pairs.select(
        "doc_id",
        F.transform("pairs", lambda p: p["term"]).alias("terms"),
        F.transform("pairs", lambda p: p["tfidf"]).alias("weights"),
        "norm",
    )


def inverted_index(counts: DataFrame) -> DataFrame:
    """``(term, df, doc_ids)``: each term's sorted posting list."""
    return counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.array_sort(F.collect_list("doc_id")).alias("doc_ids")
    )


def inverted_index_blocks(counts: DataFrame, block_length: int = 1000) -> DataFrame:
    """``(term, df, bucket, piece, n_postings, doc_ids)``: posting lists cut into blocks of at most ``block_length``.

    A term in ``df`` documents gets ``ceil(df / block_length)`` hash buckets of
    its document ids; a bucket that comes out longer than ``block_length`` is
    cut into pieces by its sorted ids. Buckets are keyed by ``(term, bucket)``,
    so even a term found in most documents is spread over many tasks and never
    gathered into one row or one task. Every posting lands in exactly one block.
    """
    postings = counts.select("term", "doc_id")
    sizes = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    bucketed = postings.join(sizes, "term").withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("df") / F.lit(block_length))).cast("long")
    )
    ordered = Window.partitionBy("term", "bucket").orderBy("doc_id")
    pieces = bucketed.withColumn(
        "piece", F.floor((F.row_number().over(ordered) - 1) / F.lit(block_length)).cast("long")
    )
    return pieces.groupBy("term", "bucket", "piece").agg(
        F.first("df").alias("df"),
        F.count(F.lit(1)).alias("n_postings"),
        F.array_sort(F.collect_list("doc_id")).alias("doc_ids"),
    ).select("term", "df", "bucket", "piece", "n_postings", "doc_ids")


def top_terms_per_folder(folder_terms: DataFrame, k: int = 10) -> DataFrame:
    """``(folder, rank, term, n)``: each folder's ``k`` most frequent terms."""
    per_folder = folder_terms.groupBy("folder", "term").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_per_group(per_folder, ["folder"], [F.col("n").desc(), F.col("term")], k)
    return ranked.select("folder", "rank", "term", "n")


def idf_per_folder(folder_terms: DataFrame) -> DataFrame:
    """``(folder, term, idf)``: every folder treated as its own corpus, in one job.

    ``folder_terms`` holds ``(folder, doc_id, term)``. The folder simply joins
    the document id in every key, so all folders share the same shuffles.
    Rows without a folder belong to none; leaving them out first, as the last
    join would, lets the number of documents come from the shuffle of the counts.
    """
    keyed = folder_terms.where(F.col("folder").isNotNull()).select(F.struct("folder", "doc_id").alias("key"), "term")
    counts = term_counts(keyed.withColumnRenamed("key", "doc_id"))
    tf_table = tf(counts).select(F.col("doc_id.folder").alias("folder"), "term", "tf")
    n_docs = (
        doc_totals(counts)
        .where(F.col("total") > 0)
        .groupBy(F.col("doc_id.folder").alias("folder"))
        .agg(F.count(F.lit(1)).alias("n_docs"))
    )
    sums = tf_table.groupBy("folder", "term").agg(F.sum("tf").alias("tf_sum"))
    return (
        sums.join(n_docs, "folder")
        .where(F.col("tf_sum") > 0)
        .select("folder", "term", F.log(F.col("n_docs") / F.col("tf_sum")).alias("idf"))
    )
