"""Jobs over the landed corpus: tokens, counts, weights, rankings and profiles.

Each job takes a SparkSession and a folder holding ``corpus_lines.parquet``
(and, where named, ``stopword_sets.parquet``) and returns a lazy DataFrame.
The ``*_SQL`` constants state the same result as DuckDB SQL over those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.jobs import tables
from termweights.jobs.oracle import BASE_NAME_SQL, CORPUS_CTES, STOPWORDS_SQL
from termweights.operators import profiles, ranking, search, text, weights
from termweights.session import spread


def read_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Corpus rows ``(doc_id, line)``; hidden and temporary files are skipped."""
    return tables.corpus(spark, base)


READ_CORPUS_SQL = CORPUS_CTES + "SELECT doc_id, line FROM corpus"


def raw_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every token occurrence ``(doc_id, term)``, stopwords kept."""
    return text.tokenize(tables.corpus(spark, base))


RAW_TOKENS_SQL = CORPUS_CTES + "SELECT doc_id, term FROM tokens"


def content_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token occurrences ``(doc_id, term)`` with the default stopwords removed."""
    return tables.terms(spark, base)


CONTENT_TOKENS_SQL = CORPUS_CTES + "SELECT doc_id, term FROM terms"


def term_counts(spark: SparkSession, base: str) -> DataFrame:
    """``(term, doc_id, f)``: occurrences of each term in each document."""
    return tables.weights(spark, base).counts


TERM_COUNTS_SQL = CORPUS_CTES + "SELECT term, doc_id, f FROM counts"


def doc_totals(spark: SparkSession, base: str) -> DataFrame:
    """``(doc_id, total)`` for documents that keep at least one term."""
    return tables.totals(spark, base)


DOC_TOTALS_SQL = CORPUS_CTES + "SELECT doc_id, total FROM totals"


def corpus_size(spark: SparkSession, base: str) -> DataFrame:
    """One row ``(n_docs)``: N, the documents with at least one term."""
    return weights.corpus_size(tables.totals(spark, base))


CORPUS_SIZE_SQL = CORPUS_CTES + "SELECT n_docs FROM size"


def tf_weights(spark: SparkSession, base: str) -> DataFrame:
    """``(term, doc_id, tf)`` with tf = f / total."""
    return tables.weights(spark, base).tf


TF_WEIGHTS_SQL = CORPUS_CTES + "SELECT term, doc_id, tf FROM tf"


def idf_weights(spark: SparkSession, base: str) -> DataFrame:
    """``(term, idf)`` with idf = ln(N / Σ_d tf)."""
    return tables.weights(spark, base).idf


IDF_WEIGHTS_SQL = CORPUS_CTES + "SELECT term, idf FROM idf"


def tfidf_weights(spark: SparkSession, base: str) -> DataFrame:
    """``(doc_id, term, tfidf)``: tf times idf for every document-term pair."""
    return tables.weights(spark, base).tfidf


TFIDF_WEIGHTS_SQL = CORPUS_CTES + "SELECT doc_id, term, tfidf FROM tfidf"


def top_terms_by_count(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """``(doc_id, rank, term, f)``: each document's n most frequent terms."""
    return ranking.top_terms(tables.weights(spark, base).counts, n)


TOP_TERMS_BY_COUNT_SQL = CORPUS_CTES + """
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY f DESC, term) AS BIGINT) AS rank, term, f
FROM counts QUALIFY rank <= 5"""


def top_terms_by_tfidf(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """``(doc_id, rank, term, tfidf)``: each document's n highest-weighted terms."""
    return ranking.top_terms_by_tfidf(tables.weights(spark, base).tfidf, n)


TOP_TERMS_BY_TFIDF_SQL = CORPUS_CTES + """
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY round(tfidf, 9) DESC, term) AS BIGINT) AS rank,
       term, tfidf
FROM tfidf QUALIFY rank <= 5"""


def keep_stopwords_counts(spark: SparkSession, base: str) -> DataFrame:
    """``(term, doc_id, f)`` counting every token, stopwords included."""
    return weights.term_counts(tables.terms(spark, base, stopwords=()))


KEEP_STOPWORDS_COUNTS_SQL = CORPUS_CTES + "SELECT term, doc_id, count(*) AS f FROM tokens GROUP BY term, doc_id"


def min_length_counts(spark: SparkSession, base: str, min_length: int = 2) -> DataFrame:
    """``(term, doc_id, f, tfidf)`` when tokens shorter than ``min_length`` are dropped first."""
    w = tables.weights(spark, base, min_length=min_length)
    shares = weights.tf(w.counts, keep_f=True)
    return shares.join(w.idf, "term").select("term", "doc_id", "f", (F.col("tf") * F.col("idf")).alias("tfidf"))


MIN_LENGTH_COUNTS_SQL = f"""
WITH corpus AS (
  SELECT {BASE_NAME_SQL} AS doc_id, line FROM corpus_lines
  WHERE NOT (starts_with({BASE_NAME_SQL}, '_') OR starts_with({BASE_NAME_SQL}, '.'))),
tokens AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[a-z0-9]+')) AS term
  FROM corpus),
terms AS (SELECT doc_id, term FROM tokens WHERE term NOT IN ({STOPWORDS_SQL}) AND length(term) >= 2),
counts AS (SELECT term, doc_id, count(*) AS f FROM terms GROUP BY term, doc_id),
totals AS (SELECT doc_id, CAST(sum(f) AS BIGINT) AS total FROM counts GROUP BY doc_id),
tf AS (SELECT term, doc_id, f, CAST(f AS DOUBLE) / total AS tf FROM counts JOIN totals USING (doc_id)),
idf AS (SELECT term, ln((SELECT count(*) FROM totals) / sum(tf)) AS idf FROM tf GROUP BY term)
SELECT term, doc_id, f, tf * idf AS tfidf FROM tf JOIN idf USING (term)"""


def stopword_set_counts(spark: SparkSession, base: str, set_name: str = "english_core") -> DataFrame:
    """``(term, doc_id, f)`` with a named stopword list in place of the built-in one."""
    words = text.stopword_set(tables.table(spark, base, "stopword_sets"), set_name)
    return weights.term_counts(tables.terms(spark, base, stopwords=words))


STOPWORD_SET_COUNTS_SQL = CORPUS_CTES + """,
words AS (SELECT DISTINCT lower(trim(word)) AS term FROM stopword_sets
          WHERE set_name = 'english_core' AND word IS NOT NULL)
SELECT term, doc_id, count(*) AS f FROM tokens WHERE term NOT IN (SELECT term FROM words)
GROUP BY term, doc_id"""


def document_frequency(spark: SparkSession, base: str) -> DataFrame:
    """``(term, df)``: how many documents contain each term."""
    return weights.document_frequency(tables.weights(spark, base).counts)


DOCUMENT_FREQUENCY_SQL = CORPUS_CTES + "SELECT term, count(*) AS df FROM counts GROUP BY term"


def vocabulary_stats(spark: SparkSession, base: str) -> DataFrame:
    """``(term, df, occurrences, tf_sum, idf)`` per corpus term."""
    return profiles.vocabulary_stats(tables.weights(spark, base))


VOCABULARY_STATS_SQL = CORPUS_CTES + """
SELECT term, count(*) AS df, CAST(sum(f) AS BIGINT) AS occurrences, sum(tf) AS tf_sum,
       ln((SELECT n_docs FROM size) / sum(tf)) AS idf
FROM counts JOIN tf USING (term, doc_id) GROUP BY term"""


def corpus_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row of corpus-wide figures."""
    return profiles.corpus_summary(tables.corpus(spark, base), tables.weights(spark, base))


CORPUS_SUMMARY_SQL = CORPUS_CTES + """
SELECT (SELECT count(*) FROM corpus) AS n_rows,
       (SELECT count(DISTINCT doc_id) FROM corpus) AS n_docs_read,
       (SELECT n_docs FROM size) AS n_docs,
       (SELECT count(*) FROM tokens) AS n_tokens,
       (SELECT count(*) FROM terms) AS n_terms,
       (SELECT count(DISTINCT term) FROM terms) AS vocabulary"""


def global_top_terms(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """``(rank, term, occurrences, df)``: the corpus's k most frequent terms."""
    return ranking.global_top_terms(tables.weights(spark, base).counts, k)


GLOBAL_TOP_TERMS_SQL = CORPUS_CTES + """
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, term) AS BIGINT) AS rank, term, occurrences, df
FROM (SELECT term, CAST(sum(f) AS BIGINT) AS occurrences, count(*) AS df FROM counts GROUP BY term)
QUALIFY rank <= 100"""


def hapax_terms(spark: SparkSession, base: str) -> DataFrame:
    """``(term, doc_id)``: terms that occur exactly once in the corpus."""
    return profiles.hapax_terms(tables.weights(spark, base).counts)


HAPAX_TERMS_SQL = CORPUS_CTES + """
SELECT term, min(doc_id) AS doc_id FROM counts GROUP BY term HAVING sum(f) = 1"""


def doc_profile(spark: SparkSession, base: str) -> DataFrame:
    """One profile row per document, documents without terms included."""
    corpus = tables.corpus_with(spark, base, "file_path")
    return profiles.doc_profile(corpus, tables.weights(spark, base).counts)


DOC_PROFILE_SQL = CORPUS_CTES + """,
per_doc AS (
  SELECT doc_id, count(DISTINCT file_path) AS n_files, count(*) AS n_rows,
         count(*) FILTER (WHERE line IS NULL) AS n_null_lines,
         CAST(coalesce(sum(len(regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[a-z0-9]+'))), 0) AS BIGINT)
           AS n_tokens
  FROM corpus GROUP BY doc_id),
per_terms AS (SELECT doc_id, CAST(sum(f) AS BIGINT) AS total, count(*) AS distinct_terms FROM counts GROUP BY doc_id)
SELECT doc_id, n_files, n_rows, n_null_lines, n_tokens,
       coalesce(total, 0) AS total, coalesce(distinct_terms, 0) AS distinct_terms
FROM per_doc LEFT JOIN per_terms USING (doc_id)"""


def doc_vector_norms(spark: SparkSession, base: str) -> DataFrame:
    """``(doc_id, n_terms, l2_norm)`` of each document's tfidf vector."""
    return profiles.doc_vector_norms(tables.weights(spark, base).tfidf)


DOC_VECTOR_NORMS_SQL = CORPUS_CTES + """
SELECT doc_id, count(*) AS n_terms, sqrt(sum(tfidf * tfidf)) AS l2_norm FROM tfidf GROUP BY doc_id"""


def top_weighted_pairs(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """``(rank, doc_id, term, tfidf)``: the k largest weights in the corpus."""
    return ranking.top_weighted_pairs(tables.weights(spark, base).tfidf, k)


TOP_WEIGHTED_PAIRS_SQL = CORPUS_CTES + """
SELECT CAST(row_number() OVER (ORDER BY round(tfidf, 9) DESC, doc_id, term) AS BIGINT) AS rank, doc_id, term, tfidf
FROM tfidf QUALIFY rank <= 100"""


def non_ascii_loss_per_doc(spark: SparkSession, base: str) -> DataFrame:
    """Per document, how many code points the ASCII-only tokenizer ignores."""
    return profiles.non_ascii_loss(tables.corpus(spark, base))


NON_ASCII_LOSS_PER_DOC_SQL = CORPUS_CTES + """,
lines AS (SELECT doc_id, length(line) AS n_chars,
                 length(line) - length(regexp_replace(line, '[^\\x00-\\x7F]', '', 'g')) AS n_non_ascii
          FROM corpus WHERE line IS NOT NULL)
SELECT doc_id, CAST(sum(n_chars) AS BIGINT) AS n_chars, CAST(sum(n_non_ascii) AS BIGINT) AS n_non_ascii,
       count(*) FILTER (WHERE n_non_ascii > 0) AS n_lines_non_ascii
FROM lines GROUP BY doc_id HAVING sum(n_non_ascii) > 0"""


def sorted_tfidf_report(spark: SparkSession, base: str, limit: int = 30) -> DataFrame:
    """The first ``limit`` tfidf rows by document, then weight descending."""
    return ranking.sorted_tfidf_report(tables.weights(spark, base).tfidf, limit)


SORTED_TFIDF_REPORT_SQL = CORPUS_CTES + """
SELECT CAST(row_number() OVER (ORDER BY doc_id, round(tfidf, 9) DESC, term) AS BIGINT) AS pos, doc_id, term, tfidf
FROM tfidf QUALIFY pos <= 30"""


def sorted_top_terms_report(spark: SparkSession, base: str, limit: int = 15) -> DataFrame:
    """The first ``limit`` rows of the top-5 table by document, then rank."""
    top = ranking.top_terms(tables.weights(spark, base).counts, 5)
    return ranking.sorted_top_terms_report(top, limit)


SORTED_TOP_TERMS_REPORT_SQL = CORPUS_CTES + """,
top AS (SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY f DESC, term) AS rank, term, f
        FROM counts QUALIFY rank <= 5)
SELECT CAST(row_number() OVER (ORDER BY doc_id, rank) AS BIGINT) AS pos, doc_id, CAST(rank AS BIGINT) AS rank, term, f
FROM top QUALIFY pos <= 15"""


def tf_sum_audit(spark: SparkSession, base: str, tol: float = 1e-9) -> DataFrame:
    """``(doc_id, tf_sum, ok)``: each document's tf values must add up to one."""
    return weights.check_tf_sums(tables.weights(spark, base).tf, tol)


TF_SUM_AUDIT_SQL = CORPUS_CTES + """
SELECT doc_id, sum(tf) AS tf_sum, abs(sum(tf) - 1) <= 1e-9 AS ok FROM tf GROUP BY doc_id"""


def idf_sum_audit(spark: SparkSession, base: str) -> DataFrame:
    """One row ``(n_docs, n_terms, exp_sum, ok)`` checking Σ exp(-idf) = 1."""
    w = tables.weights(spark, base)
    return weights.check_idf_sum(w.idf, w.size)


IDF_SUM_AUDIT_SQL = CORPUS_CTES + """
SELECT (SELECT n_docs FROM size) AS n_docs, count(*) AS n_terms, coalesce(sum(exp(-idf)), 0.0) AS exp_sum,
       abs(coalesce(sum(exp(-idf)), 0.0) - 1) <= 1e-9 AS ok
FROM idf"""


def empty_documents(spark: SparkSession, base: str) -> DataFrame:
    """``(doc_id, n_rows, n_tokens)``: documents read that keep no term."""
    return profiles.empty_documents(tables.corpus(spark, base), tables.weights(spark, base).totals)


EMPTY_DOCUMENTS_SQL = CORPUS_CTES + """
SELECT doc_id, count(*) AS n_rows,
       CAST(coalesce(sum(len(regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[a-z0-9]+'))), 0) AS BIGINT)
         AS n_tokens
FROM corpus WHERE doc_id NOT IN (SELECT doc_id FROM totals) GROUP BY doc_id"""


def doc_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    """``(bucket_low, n_docs, terms)``: documents by length in power-of-two buckets."""
    return profiles.doc_length_histogram(tables.weights(spark, base).totals)


DOC_LENGTH_HISTOGRAM_SQL = CORPUS_CTES + """
SELECT CAST(pow(2, floor(log2(total))) AS BIGINT) AS bucket_low, count(*) AS n_docs, CAST(sum(total) AS BIGINT) AS terms
FROM totals GROUP BY 1"""


def top_terms_per_folder(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """``(folder, rank, term, n)``: each landing folder's k most frequent terms."""
    return profiles.top_terms_per_folder(tables.folder_terms(spark, base), k)


TOP_TERMS_PER_FOLDER_SQL = CORPUS_CTES + """,
fterms AS (
  SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder,
         unnest(regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[a-z0-9]+')) AS term
  FROM corpus)
SELECT folder, CAST(row_number() OVER (PARTITION BY folder ORDER BY n DESC, term) AS BIGINT) AS rank, term, n
FROM (SELECT folder, term, count(*) AS n FROM fterms WHERE term NOT IN (""" + STOPWORDS_SQL + """) GROUP BY folder, term)
QUALIFY rank <= 10"""


def idf_per_folder_corpus(spark: SparkSession, base: str) -> DataFrame:
    """``(folder, term, idf)``: the idf table of every landing folder as its own corpus."""
    return profiles.idf_per_folder(tables.folder_terms(spark, base))


IDF_PER_FOLDER_CORPUS_SQL = CORPUS_CTES + """,
fterms AS (
  SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder, doc_id,
         unnest(regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[a-z0-9]+')) AS term
  FROM corpus),
fcounts AS (SELECT folder, doc_id, term, count(*) AS f FROM fterms
            WHERE term NOT IN (""" + STOPWORDS_SQL + """) GROUP BY ALL),
ftotals AS (SELECT folder, doc_id, sum(f) AS total FROM fcounts GROUP BY ALL),
fn AS (SELECT folder, count(*) AS n_docs FROM ftotals GROUP BY folder),
ftf AS (SELECT folder, term, CAST(f AS DOUBLE) / total AS tf FROM fcounts JOIN ftotals USING (folder, doc_id))
SELECT folder, term, ln(any_value(n_docs) / sum(tf)) AS idf FROM ftf JOIN fn USING (folder) GROUP BY folder, term"""


def inverted_index(spark: SparkSession, base: str) -> DataFrame:
    """``(term, df, doc_ids)``: every term's sorted posting list."""
    return profiles.inverted_index(tables.weights(spark, base).counts)


INVERTED_INDEX_SQL = CORPUS_CTES + """
SELECT term, count(*) AS df, list_sort(list(doc_id)) AS doc_ids FROM counts GROUP BY term"""


def inverted_index_blocks(spark: SparkSession, base: str, block_length: int = 1000) -> DataFrame:
    """``(term, df, bucket, piece, n_postings, doc_ids)``: every term's postings in blocks of bounded length."""
    return profiles.inverted_index_blocks(tables.weights(spark, base).counts, block_length)


def tfidf_sparse_vectors(spark: SparkSession, base: str) -> DataFrame:
    """``(doc_id, terms, weights, norm)``: each document's tfidf as a sparse vector row."""
    return profiles.sparse_vectors(tables.weights(spark, base).tfidf)


TFIDF_SPARSE_VECTORS_SQL = CORPUS_CTES + """
SELECT doc_id, list(term ORDER BY term) AS terms, list(tfidf ORDER BY term) AS weights,
       sqrt(sum(tfidf * tfidf)) AS norm
FROM tfidf GROUP BY doc_id"""


def _document_weights(spark: SparkSession, base: str, by_document: bool = True) -> weights.Weights:
    """Weights of the ``documents`` table.

    The table holds one bounded row per unique document id, so hash-partitioning
    on it cannot skew, and counts, totals and top-n then need no further
    shuffle. Plans that branch (tf, idf and tfidf read the counts several
    times) spread rows round-robin instead, so that the counts' own shuffle
    exists and every branch reuses it.
    """
    docs = tables.table(spark, base, "documents").select("doc_id", "text")
    docs = spread(docs, key="doc_id") if by_document else spread(docs)
    return weights.Weights(text.analyze(docs, text="text"))


def documents_term_counts(spark: SparkSession, base: str) -> DataFrame:
    """``(term, doc_id, f)`` over the ``documents`` table (one row per document, BIGINT ids)."""
    return _document_weights(spark, base).counts


DOCUMENTS_CTES = f"""
WITH tokens AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[a-z0-9]+')) AS term
  FROM documents),
counts AS (SELECT term, doc_id, count(*) AS f FROM tokens WHERE term NOT IN ({STOPWORDS_SQL}) GROUP BY term, doc_id),
totals AS (SELECT doc_id, CAST(sum(f) AS BIGINT) AS total FROM counts GROUP BY doc_id),
tf AS (SELECT term, doc_id, CAST(f AS DOUBLE) / total AS tf FROM counts JOIN totals USING (doc_id)),
idf AS (SELECT term, ln((SELECT count(*) FROM totals) / sum(tf)) AS idf FROM tf GROUP BY term)
"""

DOCUMENTS_TERM_COUNTS_SQL = DOCUMENTS_CTES + "SELECT term, doc_id, f FROM counts"


def documents_top_terms(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """``(doc_id, rank, term, f)``: top-n terms by count of every row of ``documents``."""
    return ranking.top_terms(_document_weights(spark, base).counts, n)


DOCUMENTS_TOP_TERMS_SQL = DOCUMENTS_CTES + """
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY f DESC, term) AS BIGINT) AS rank, term, f
FROM counts QUALIFY rank <= 5"""


def documents_tfidf(spark: SparkSession, base: str) -> DataFrame:
    """``(doc_id, term, tfidf)`` over the ``documents`` table."""
    return _document_weights(spark, base, by_document=False).tfidf


DOCUMENTS_TFIDF_SQL = DOCUMENTS_CTES + "SELECT doc_id, term, tf * idf AS tfidf FROM tf JOIN idf USING (term)"


def rank_docs_for_query(spark: SparkSession, base: str, query: str | None = None, k: int = 10) -> DataFrame:
    """``(rank, doc_id, score, matched)``: documents ranked for a free-text query.

    Without ``query``, the text searched is the corpus's three most frequent
    terms, so the job always exercises the whole index.
    """
    w = tables.weights(spark, base)
    if query is None:
        top3 = ranking.global_top_terms(w.counts, 3)
        query_rows = top3.agg(F.concat_ws(" ", F.collect_list("term")).alias("line"))
    else:
        query_rows = spark.createDataFrame([(query,)], "line string")
    return search.rank_documents(w, query_rows, k)
