-- The groups of documents that share 85 % of their four-word shingles, directly or by way of others.
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT
        row_number() OVER () AS doc,
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), words AS (
    SELECT doc, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER ahead = 4 OR place = 1
), sizes AS MATERIALIZED (
    SELECT doc, count(*) AS size FROM shingles GROUP BY doc
), meetings AS (
    SELECT a.doc AS one, b.doc AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM meetings JOIN sizes a ON a.doc = one JOIN sizes b ON b.doc = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), reached AS (
    SELECT doc, doc AS member FROM docs
    UNION
    SELECT doc, other FROM reached JOIN links ON one = member
), components AS (
    SELECT reached.doc, min(doc_id) AS component_id, count(*) AS component_size
    FROM reached JOIN docs ON docs.doc = member
    GROUP BY ALL
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, component_size
FROM docs JOIN components USING (doc) LEFT JOIN sizes USING (doc)
