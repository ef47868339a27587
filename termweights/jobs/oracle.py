"""Reference SQL shared by the jobs' DuckDB cross-checks.

Each job module states, next to its code, a DuckDB query over the input
tables (registered as views under their table names) that computes the same
rows. ``CORPUS_CTES`` is their common prefix: corpus rows, tokens, terms,
counts, totals, tf, idf and tfidf.

DuckDB lowercases ``İ`` to a plain ``i`` while the JVM gives ``i`` plus a
combining dot, so the SQL spells the JVM's result out before lowercasing.
"""

STOPWORDS_SQL = (
    "'a','an','the','and','or','but','if','then','else','when','of','on','in','to',"
    "'from','by','for','with','is','are','was','were','be','been','being','it','its'"
)

BASE_NAME_SQL = "regexp_extract(file_path, '[^/]*$')"

CORPUS_CTES = f"""
WITH corpus AS (
  SELECT {BASE_NAME_SQL} AS doc_id, line, file_path, modified_at, ingested_at
  FROM corpus_lines
  WHERE NOT (starts_with({BASE_NAME_SQL}, '_') OR starts_with({BASE_NAME_SQL}, '.'))),
tokens AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[a-z0-9]+')) AS term
  FROM corpus),
terms AS (SELECT doc_id, term FROM tokens WHERE term NOT IN ({STOPWORDS_SQL})),
counts AS (SELECT term, doc_id, count(*) AS f FROM terms GROUP BY term, doc_id),
totals AS (SELECT doc_id, CAST(sum(f) AS BIGINT) AS total FROM counts GROUP BY doc_id),
size AS (SELECT count(*) AS n_docs FROM totals),
tf AS (SELECT term, doc_id, CAST(f AS DOUBLE) / total AS tf FROM counts JOIN totals USING (doc_id)),
idf AS (SELECT term, ln((SELECT n_docs FROM size) / sum(tf)) AS idf FROM tf GROUP BY term),
tfidf AS (SELECT doc_id, term, tf * idf AS tfidf FROM tf JOIN idf USING (term))
"""
