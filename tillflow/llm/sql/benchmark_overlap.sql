WITH folded AS (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
texts AS MATERIALIZED (SELECT *, len(words) AS n_words FROM folded),
stretches AS MATERIALIZED (
    SELECT row_no, is_item, id, n_words, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS stretch
    FROM (SELECT row_no, is_item, id, n_words, unnest(words) AS word, unnest(range(n_words)) AS place FROM texts)
),
windows AS (SELECT DISTINCT id AS item_id, stretch FROM stretches WHERE is_item AND len(stretch) = least(n_words, 10)),
hit_words AS (
    SELECT d.row_no, w.item_id, unnest(range(d.place, d.place + len(w.stretch))) AS place
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(stretch)) FROM windows)) AS size
          FROM stretches WHERE NOT is_item) d
    JOIN windows w ON d.stretch[:d.size] = w.stretch
),
hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hit_words GROUP BY row_no
)
SELECT id AS doc_id, n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.row_no IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON texts.row_no = hits.row_no
WHERE NOT is_item
