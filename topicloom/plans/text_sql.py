"""DuckDB SQL equivalents of the ``text`` jobs, run against views named after the input tables."""


def whitespace_tokens_sql(text_col: str) -> str:
    """Build a SQL expression that splits a column on whitespace into non-empty, lowercase tokens."""
    return rf"regexp_extract_all(lower(replace(coalesce({text_col}, ''), 'İ', 'i' || chr(775))), '[^ \t\n\x0b\f\r]+')"


def terms_sql(text_col: str) -> str:
    """Build a SQL expression that extracts alphabetic tokens of four or more letters."""
    return rf"list_filter({whitespace_tokens_sql(text_col)}, lambda t: regexp_full_match(t, '\p{{L}}{{4,}}'))"


def ranked_terms_sql(table: str, key_col: str, text_col: str) -> str:
    """Build a query that counts and ranks the terms in a table."""
    return f"""
SELECT term, count(*) AS term_count, count(DISTINCT doc) AS doc_count,
       row_number() OVER (ORDER BY count(*) DESC, term) AS rank
FROM (SELECT {key_col} AS doc, unnest({terms_sql(text_col)}) AS term FROM {table})
GROUP BY term
"""


CORPUS_OCCURRENCES = f"""
SELECT path, source_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS place
FROM (SELECT path, source_id, {terms_sql("text")} AS terms FROM corpus_files)
"""

CORPUS_TERM_RANKS = ranked_terms_sql("corpus_files", "path", "text")

DOCUMENT_TERM_RANKS = ranked_terms_sql("documents", "doc_id", "text")

DOC_IDS = """
SELECT path, row_number() OVER (ORDER BY path) - 1 AS doc_id, row_number() OVER (ORDER BY path) = 1 AS is_first,
       length(text) AS n_chars
FROM corpus_files
"""

CORPUS_TOKENS = f"""
SELECT path, len(tokens) AS n_split, len(list_filter(tokens, lambda t: length(t) >= 4)) AS n_long, terms
FROM (SELECT path, {whitespace_tokens_sql("text")} AS tokens, {terms_sql("text")} AS terms FROM corpus_files)
"""

SENTENCE_TOKENS = """
SELECT id, words, list_filter(words, lambda w: NOT list_contains(stop_list, w)) AS filtered
FROM (
    SELECT id, regexp_extract_all(lower(replace(coalesce(sentence, ''), 'İ', 'i' || chr(775))), '[a-z0-9_]+') AS words,
           (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stop_list
    FROM sentence_rows
)
"""

CORPUS_VOCABULARY = f"SELECT rank - 301 AS term_id, term, term_count FROM ({CORPUS_TERM_RANKS}) WHERE rank > 300"

TOP_N_VOCABULARY = f"""
WITH counts AS (
    SELECT term, count(*) AS term_count, count(DISTINCT id) AS doc_count
    FROM (SELECT id, unnest(filtered) AS term FROM ({SENTENCE_TOKENS})) GROUP BY term
), eligible AS (
    SELECT 'default' AS setting, 20 AS size, * FROM counts
    UNION ALL SELECT 'by_count', 5000, * FROM counts WHERE doc_count >= 5
    UNION ALL SELECT 'by_share', 5000, * FROM counts
    WHERE doc_count * 100 >= (SELECT count(DISTINCT id) FROM sentence_rows)
)
SELECT setting, row_number() OVER (PARTITION BY setting ORDER BY term_count DESC, term) - 1 AS term_id,
       term, term_count, doc_count
FROM eligible QUALIFY term_id < size
"""

DOC_TERM_COUNTS = f"""
SELECT path, term_id, count(*) AS n FROM ({CORPUS_OCCURRENCES}) JOIN ({CORPUS_VOCABULARY}) USING (term) GROUP BY ALL
"""

COUNT_VECTORS = f"""
WITH vocabulary AS ({CORPUS_VOCABULARY}),
cells AS ({DOC_TERM_COUNTS}),
vectors AS (
    SELECT path, list(term_id ORDER BY term_id) AS term_ids, list(n ORDER BY term_id) AS counts FROM cells GROUP BY path
)
SELECT path, (SELECT count(*) FROM vocabulary) AS vocab_size,
       coalesce(term_ids, []) AS term_ids, coalesce(counts, []) AS counts
FROM corpus_files LEFT JOIN vectors USING (path)
"""

DENSE_TERM_MATRIX = f"""
WITH vocabulary AS (SELECT term_id, term FROM ({TOP_N_VOCABULARY}) WHERE setting = 'default'),
cells AS (SELECT id, unnest(range(20)) AS term_id FROM (SELECT DISTINCT id FROM sentence_rows)),
counts AS (
    SELECT id, term, count(*) AS n FROM (SELECT id, unnest(filtered) AS term FROM ({SENTENCE_TOKENS})) GROUP BY ALL
)
SELECT id, term_id, term, coalesce(n, 0) AS n
FROM cells JOIN vocabulary USING (term_id) LEFT JOIN counts USING (id, term)
"""

ENCODED_TERMS = f"""
WITH encoded AS (
    SELECT path, list(term_id ORDER BY place) FILTER (term_id IS NOT NULL) AS term_ids,
           count(*) - count(term_id) AS n_unknown
    FROM ({CORPUS_OCCURRENCES}) LEFT JOIN model_vocab USING (term) GROUP BY path
)
SELECT path, coalesce(term_ids, []) AS term_ids, coalesce(n_unknown, 0) AS n_unknown
FROM corpus_files LEFT JOIN encoded USING (path)
"""

VOCABULARY_COVERAGE = f"""
SELECT f.source_id, count(DISTINCT path) AS n_docs,
       count(DISTINCT path) - count(DISTINCT path) FILTER (term_id IS NOT NULL) AS n_unscorable,
       count(term) AS n_tokens, count(term_id) AS n_known,
       count(DISTINCT term) FILTER (term_id IS NULL) AS n_new_terms,
       count(term_id) / nullif(count(term), 0) AS coverage
FROM corpus_files f LEFT JOIN ({CORPUS_OCCURRENCES}) USING (path) LEFT JOIN model_vocab USING (term)
GROUP BY f.source_id
"""

EXTENDED_VOCABULARY = f"""
WITH ranks AS ({CORPUS_TERM_RANKS})
SELECT term_id, term, coalesce(term_count, 0) AS term_count, false AS is_new
FROM model_vocab LEFT JOIN ranks USING (term)
UNION ALL
SELECT (SELECT coalesce(max(term_id), -1) FROM model_vocab) + row_number() OVER (ORDER BY rank), term, term_count, true
FROM ranks ANTI JOIN model_vocab USING (term) WHERE rank > 300
"""

TOP_TERMS_PER_SOURCE = f"""
WITH occurrences AS (SELECT source_id, index_name, doc_id, unnest({terms_sql("body")}) AS term FROM store_docs),
common AS (SELECT term FROM occurrences GROUP BY term ORDER BY count(*) DESC, term LIMIT 300)
SELECT source_id, CAST(row_number() OVER (PARTITION BY source_id ORDER BY count(*) DESC, term) AS INTEGER) AS rank,
       term, count(*) AS term_count, count(DISTINCT (index_name, doc_id)) AS doc_count
FROM occurrences ANTI JOIN common USING (term) WHERE source_id IS NOT NULL
GROUP BY source_id, term QUALIFY rank <= 10
"""

INDEXED_AUTHORS = """
WITH author_labels AS (
    SELECT author, row_number() OVER (ORDER BY count(*) DESC, author) - 1 AS label_index
    FROM store_docs WHERE author IS NOT NULL GROUP BY author
)
SELECT index_name, doc_id, author, label_index FROM store_docs LEFT JOIN author_labels USING (author)
"""
