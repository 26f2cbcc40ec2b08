WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM (SELECT row_no, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
repeats AS (
    SELECT row_no, word, place,
           coalesce(passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS repeated
    FROM windows
),
judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS removed FROM repeats
),
kept AS (
    SELECT row_no, count(*) FILTER (removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept_words
    FROM judged GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
       sha256(coalesce(kept_words, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
