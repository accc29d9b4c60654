"""DuckDB reference queries for the ``search`` jobs with their default arguments."""

TERM_MATCHES = """
SELECT 'category' AS field, index_name, doc_id FROM store_docs WHERE category = 'science'
UNION ALL SELECT 'tags', index_name, doc_id FROM store_docs WHERE list_contains(tags, 'urgent')
UNION ALL SELECT 'meta.region', index_name, doc_id FROM store_docs WHERE meta.region = 'north'
"""

RANGE_MATCHES = """
SELECT 'view_count' AS field, index_name, doc_id FROM store_docs WHERE view_count BETWEEN 1000 AND 5000
UNION ALL SELECT 'serial_no', index_name, doc_id FROM store_docs
WHERE serial_no BETWEEN 9007199254740993 AND 18014398509481984
UNION ALL SELECT 'ratings', index_name, doc_id FROM store_docs WHERE list_has_any(ratings, [4, 5])
UNION ALL SELECT 'created_at', index_name, doc_id FROM store_docs
WHERE created_at BETWEEN TIMESTAMP '2024-03-01' AND TIMESTAMP '2024-04-01'
"""

ALL_CLAUSE_MATCHES = """
SELECT index_name, doc_id, author, view_count FROM store_docs
WHERE status = 'published' AND list_contains(tags, 'urgent')
  AND view_count BETWEEN 0 AND 5000 AND list_has_any(ratings, [8, 9, 10])
"""

TOKEN_MATCHES = """
SELECT index_name, doc_id, author,
       len(list_filter(regexp_extract_all(lower(body), '[a-z0-9_]+'), lambda t: t = 'velmora')) AS n_hits
FROM store_docs WHERE n_hits > 0
"""

SEARCH_RESPONSE = """
WITH found AS (
    SELECT doc_id, author, category FROM store_docs
    WHERE index_name = 'articles' AND status = 'published' AND view_count BETWEEN 100 AND 5000
), authors AS (
    SELECT 'outer' AS section, CAST(row_number() OVER (ORDER BY count(*) DESC, author) AS INTEGER) AS outer_rank,
           0 AS inner_rank, CAST(NULL AS BIGINT) AS doc_id, author, CAST(NULL AS VARCHAR) AS category,
           count(*) AS doc_count
    FROM found WHERE author IS NOT NULL GROUP BY author QUALIFY outer_rank <= 100
)
SELECT * FROM authors
UNION ALL SELECT 'total', 0, 0, NULL, NULL, NULL, count(*) FROM found
UNION ALL
SELECT 'hit', CAST(row_number() OVER (ORDER BY doc_id) AS INTEGER) AS place, 0, doc_id, author, category, NULL
FROM found QUALIFY place <= 10
UNION ALL
SELECT 'inner', outer_rank,
       CAST(row_number() OVER (PARTITION BY author ORDER BY count(*) DESC, f.category) AS INTEGER) AS place,
       NULL, author, f.category, count(*)
FROM found f JOIN authors USING (author) WHERE f.category IS NOT NULL
GROUP BY outer_rank, author, f.category QUALIFY place <= 10
"""

KEY_RANGE_SCAN = """
SELECT index_name, doc_id, serial_no, CAST((CAST(serial_no AS HUGEINT) - lowest) // 10000 AS BIGINT) AS window_no,
       row_number() OVER (PARTITION BY index_name ORDER BY serial_no, doc_id) - 1 AS position, author, score
FROM (SELECT *, min(serial_no) OVER (PARTITION BY index_name) AS lowest FROM store_docs)
WHERE status = 'published' AND serial_no IS NOT NULL
"""

FILTERED_SCAN = """
SELECT index_name, doc_id, category, tags, body FROM store_docs WHERE lang = 'en' AND view_count BETWEEN 0 AND 99
"""

RESULT_PAGES = """
SELECT position, position // 1000 AS page_no, index_name, doc_id, created_at, total
FROM (
    SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS LAST, index_name, doc_id) - 1 AS position,
           count(*) OVER () AS total, (count(*) OVER () + 999) // 1000 AS n_pages
    FROM store_docs WHERE status = 'published'
)
WHERE position // 1000 IN (0, n_pages // 2, n_pages - 1)
"""

TERMS_BUCKETS = """
SELECT index_name, field,
       CAST(row_number() OVER (PARTITION BY index_name, field ORDER BY count(*) DESC, value) AS INTEGER) AS rank,
       value, count(*) AS doc_count
FROM (
    SELECT index_name, 'author' AS field, author AS value FROM store_docs
    UNION ALL SELECT index_name, 'category', category FROM store_docs
    UNION ALL SELECT index_name, 'tags', unnest(list_distinct(tags)) FROM store_docs
)
WHERE value IS NOT NULL GROUP BY index_name, field, value QUALIFY rank <= 100
"""

NESTED_TERMS_BUCKETS = """
WITH top_sources AS (
    SELECT source_id, count(*) AS source_count FROM store_docs WHERE source_id IS NOT NULL
    GROUP BY source_id ORDER BY source_count DESC, source_id LIMIT 100
), top_categories AS (
    SELECT source_id, category, count(*) AS category_count FROM store_docs WHERE category IS NOT NULL
    GROUP BY source_id, category
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY count(*) DESC, category) <= 10
), top_tags AS (
    SELECT source_id, category, tag, count(*) AS tag_count
    FROM (SELECT source_id, category, unnest(list_distinct(tags)) AS tag FROM store_docs) WHERE tag IS NOT NULL
    GROUP BY source_id, category, tag
    QUALIFY row_number() OVER (PARTITION BY source_id, category ORDER BY count(*) DESC, tag) <= 10
)
SELECT * FROM top_sources LEFT JOIN top_categories USING (source_id) LEFT JOIN top_tags USING (source_id, category)
"""

_VALIDATED_SEARCHES = """
SELECT search_id, index_name, bucket_fields, coalesce(clauses, []) AS tests,
       len(tests) = len(list_filter(tests, lambda c:
           (c.kind = 'term' AND c.field IN ('author', 'category', 'status', 'lang', 'tags'))
           OR (c.kind = 'range' AND c.field IN ('serial_no', 'view_count', 'ratings'))
       )) AS is_valid
FROM saved_searches
"""

_MATCHING_PAIRS = f"""
SELECT * FROM ({_VALIDATED_SEARCHES}) JOIN store_docs USING (index_name)
WHERE is_valid AND len(tests) = len(list_filter(tests, lambda c: CASE c.field
    WHEN 'author' THEN author = c.value
    WHEN 'category' THEN category = c.value
    WHEN 'status' THEN status = c.value
    WHEN 'lang' THEN lang = c.value
    WHEN 'tags' THEN len(list_filter(tags, lambda t: t = c.value)) > 0
    WHEN 'serial_no' THEN serial_no BETWEEN c.lo AND c.hi
    WHEN 'view_count' THEN view_count BETWEEN c.lo AND c.hi
    WHEN 'ratings' THEN len(list_filter(ratings, lambda r: r BETWEEN c.lo AND c.hi)) > 0
END))
"""

SAVED_SEARCH_MATCHES = f"SELECT search_id, index_name, doc_id FROM ({_MATCHING_PAIRS})"

MATCH_COUNTS = f"""
SELECT search_id, is_valid, CASE WHEN is_valid THEN count(doc_id) END AS n_matches
FROM ({_VALIDATED_SEARCHES}) LEFT JOIN ({SAVED_SEARCH_MATCHES}) USING (search_id) GROUP BY search_id, is_valid
"""

SAVED_SEARCH_BUCKETS = f"""
WITH RECURSIVE prefixes AS (
    SELECT search_id, CAST([] AS VARCHAR[]) AS prefix, list_transform(bucket_fields, lambda f: CASE f
        WHEN 'author' THEN [author] WHEN 'category' THEN [category] WHEN 'status' THEN [status]
        WHEN 'lang' THEN [lang] ELSE list_distinct(tags) END) AS levels
    FROM ({_MATCHING_PAIRS})
    WHERE bucket_fields = list_filter(bucket_fields, lambda f: f IN ('author', 'category', 'status', 'lang', 'tags'))
    UNION ALL
    SELECT search_id, list_append(prefix, value), levels
    FROM (SELECT *, unnest(levels[len(prefix) + 1]) AS value FROM prefixes) WHERE value IS NOT NULL
), ranked AS (
    SELECT search_id, prefix, array_pop_back(prefix) AS parent, count(*) AS doc_count,
           row_number() OVER (PARTITION BY search_id, array_pop_back(prefix) ORDER BY count(*) DESC, prefix[-1]) AS rank
    FROM prefixes WHERE len(prefix) > 0 GROUP BY search_id, prefix
), kept AS (
    SELECT search_id, prefix, CAST(rank AS VARCHAR) AS rank_path, doc_count FROM ranked
    WHERE len(prefix) = 1 AND rank <= 100
    UNION ALL
    SELECT r.search_id, r.prefix, k.rank_path || '.' || r.rank, r.doc_count
    FROM kept k JOIN ranked r ON r.search_id = k.search_id AND r.parent = k.prefix WHERE r.rank <= 10
)
SELECT search_id, rank_path, prefix[-1] AS value, doc_count FROM kept
"""

MIN_MAX_LONG = """
SELECT index_name, field, min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT index_name, 'serial_no' AS field, serial_no AS value FROM store_docs
    UNION ALL SELECT index_name, 'view_count', view_count FROM store_docs
    UNION ALL SELECT index_name, 'score', TRY_CAST(trunc(score) AS BIGINT) FROM store_docs
)
GROUP BY index_name, field
"""

_FINITE_VALUES = """
SELECT index_name, field, CASE WHEN isfinite(number) THEN number END AS value
FROM (
    SELECT index_name, 'score' AS field, score AS number FROM store_docs
    UNION ALL SELECT index_name, 'view_count', view_count FROM store_docs
    UNION ALL SELECT index_name, 'ratings', unnest(list_append(coalesce(ratings, []), NULL)) FROM store_docs
)
"""

MIN_MAX_DOUBLE = f"""
SELECT index_name, field, min(value) AS min_value, max(value) AS max_value FROM ({_FINITE_VALUES}) GROUP BY ALL
"""

EXTENDED_STATS = f"""
SELECT index_name, field, count(value) AS n, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
       sum(value) AS total, sum(value * value) AS sum_of_squares, var_pop(value) AS variance,
       stddev_pop(value) AS std_dev, avg(value) - 2 * stddev_pop(value) AS lower_bound,
       avg(value) + 2 * stddev_pop(value) AS upper_bound
FROM ({_FINITE_VALUES}) GROUP BY index_name, field
"""

RATINGS_BY_CATEGORY_AND_REGION = """
WITH found AS (SELECT category, meta.region AS region, ratings FROM store_docs WHERE status = 'published'),
categories AS (
    SELECT category, count(*) AS category_count FROM found WHERE category IS NOT NULL
    GROUP BY category ORDER BY category_count DESC, category LIMIT 100
),
regions AS (
    SELECT category, region, count(*) AS region_count FROM found WHERE region IS NOT NULL GROUP BY category, region
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY region_count DESC, region) <= 10
),
summaries AS (
    SELECT category, min(rating) AS min_ratings, max(rating) AS max_ratings, avg(rating) AS mean_ratings
    FROM (SELECT category, CAST(unnest(ratings) AS DOUBLE) AS rating FROM found) GROUP BY category
)
FROM categories LEFT JOIN regions USING (category) LEFT JOIN summaries USING (category)
"""
