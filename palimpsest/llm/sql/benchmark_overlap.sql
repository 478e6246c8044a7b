-- The words of each document that lie in ten consecutive words of a benchmark item, or in all of a shorter one.
WITH texts AS MATERIALIZED (
    SELECT
        * EXCLUDE (text),
        row_number() OVER () AS number,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark
    )
), windows AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT number, is_item, item_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
), patterns AS MATERIALIZED (
    SELECT item_id, len(ahead) AS width, array_to_string(ahead, ' ') AS passage
    FROM windows
    WHERE is_item AND (len(ahead) = 10 OR place = 1)
), passages AS (
    SELECT number, place, array_to_string(ahead[:width], ' ') AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM patterns)) AS width FROM windows WHERE NOT is_item)
), hits AS (
    SELECT number, item_id, unnest(range(place, place + width)) AS place FROM passages JOIN patterns USING (passage)
), found AS (
    SELECT
        number,
        count(DISTINCT place) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY number
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (number)
WHERE NOT is_item
