"""DuckDB reference implementations that independently verify the queries expressible in SQL.

They read views named after the input tables and favor readability over scalability.
"""

from earshot.llm.license_texts import PHRASES, TEMPLATES

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LICENSE_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(embedding) = len(list_filter(embedding, lambda x: isfinite(x)))
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""

NEAR_DUPLICATE_CLUSTERS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1), lambda n: array_to_string(words[n:n + 3], ' ')
    )) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS overlap
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * overlap >= 85 * (a.size + b.size - overlap)
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, size AS n_shingles,
       (SELECT min(origin) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

LICENSE_REPORT_SQL = rf"""
WITH phrases(phrase, label) AS (VALUES {", ".join(map(str, PHRASES.items()))}),
wordings(text, label) AS (VALUES {", ".join(map(str, TEMPLATES.items()))}),
templates AS (SELECT label, list_distinct({_LICENSE_WORDS_SQL}) AS wanted FROM wordings),
texts AS (SELECT doc_id, coalesce({_LICENSE_WORDS_SQL}, []) AS words FROM documents),
places AS (
    SELECT doc_id, label, unnest(list_filter(
        range(len(words)), lambda n: words[n + 1:n + len(parts)] = parts
    )) AS start
    FROM texts, (SELECT label, string_split(phrase, ' ') AS parts FROM phrases)
    WHERE list_has_all(words, parts)
),
blocks AS (
    SELECT doc_id, {_LICENSE_WORDS_SQL} AS words
    FROM (
        SELECT doc_id, unnest(regexp_split_to_array(text, '[.!?\n][ \t\r]*\n')) AS text
        FROM documents
    )
),
findings AS (
    SELECT doc_id, label, start, 1::DOUBLE AS score FROM places
    UNION ALL
    SELECT doc_id, label, NULL, len(list_intersect(words, wanted)) / len(wanted)
    FROM blocks, templates
    WHERE 5 * len(list_intersect(words, wanted)) >= 4 * len(wanted)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base,
       min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label) FILTER (start IS NOT NULL), '')
           AS base_labels,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS labels,
       coalesce(max(score), 0) AS score
FROM texts LEFT JOIN findings USING (doc_id)
GROUP BY doc_id
"""
