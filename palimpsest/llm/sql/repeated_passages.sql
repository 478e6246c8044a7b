-- Each document without the words in 50-word windows that also start in a document with a smaller id.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS MATERIALIZED (
    SELECT doc, doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs
), windows AS (
    SELECT doc, doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeats AS (
    SELECT doc, place FROM windows QUALIFY rank() OVER (PARTITION BY passage ORDER BY doc_id NULLS LAST) > 1
), removed AS (
    SELECT DISTINCT doc, unnest(range(place, place + 50)) AS place FROM repeats
), kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc, place)
    GROUP BY doc
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc)
