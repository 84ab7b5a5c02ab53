"""DuckDB reference queries for the jobs in this package whose output is exactly specified."""

from chartloom.llm.license_notices import NOTICES

# Returns every column except formatted_chars, which depends on the template.
CONVERSATION_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS FIRST, role, text)
            AS said,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS FIRST, role, text)
            AS learned
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256,
    length(learned) AS loss_chars, sha256(learned) AS loss_sha256
FROM joined
"""

BENCHMARK_OVERLAP = r"""
WITH split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE kind = 'item' AND len(words) > 0
), windows AS (
    SELECT kind, id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[n : n + width - 1], ' ')
            FOR n IN range(1, len(words) - width + 2)]) AS passage
    FROM split JOIN widths ON kind = 'document' OR width = least(len(words), 13)
), hit_words AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS place
    FROM windows d JOIN windows i USING (passage)
    WHERE d.kind = 'document' AND i.kind = 'item'
), hits AS (
    SELECT id, count(DISTINCT place) AS places, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE kind = 'document'
"""

_NOTICE_ROWS = ", ".join(f"('{label}', $${text}$$)" for label, text in NOTICES)

# Compares each block with every notice that shares a word bigram with it.
LICENSE_LABELS = rf"""
WITH split AS (
    SELECT id, label, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, NULL AS label, text FROM documents
        UNION ALL SELECT row_number() OVER (), * FROM (VALUES {_NOTICE_ROWS}))
), places AS (
    SELECT id, label, place, word || ' ' || lead(word) OVER onwards AS pair,
        lead(word, 2) OVER onwards AS third
    FROM (SELECT id, label, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW onwards AS (PARTITION BY id, label ORDER BY place)
), mentions AS (
    SELECT id, place, CASE WHEN pair = 'mit license' THEN 'mit'
        WHEN pair = 'apache license' THEN 'apache'
        WHEN pair = 'general public' AND third = 'license' THEN 'gpl' END AS named
    FROM places WHERE label IS NULL AND named IS NOT NULL
), notices AS (
    SELECT DISTINCT id AS notice, label, pair, count(DISTINCT pair) OVER whole AS size,
        greatest(16, 1 << length(bin(max(place) OVER whole))) AS stride
    FROM places WHERE label IS NOT NULL WINDOW whole AS (PARTITION BY id)
), findings AS (
    SELECT id, n.label, NULL AS place, count(DISTINCT pair) / size AS score
    FROM places p JOIN notices n USING (pair), (VALUES (0), (1)) blocks(back)
    WHERE p.label IS NULL GROUP BY id, notice, n.label, size, p.place // stride - back
    HAVING 5 * count(DISTINCT pair) >= 4 * size
    UNION ALL SELECT id, named, place, 0.5 FROM mentions
)
SELECT id AS doc_id, n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label) FILTER (place IS NOT NULL), '')
        AS base_labels,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS labels,
    coalesce(max(score), 0) AS score
FROM (SELECT id, len(words) AS n_words FROM split WHERE label IS NULL) LEFT JOIN findings USING (id)
GROUP BY id, n_words
"""
