WITH ordinary AS (
    SELECT amount FROM read_headers
    JOIN chain_box ON amount BETWEEN low_fence - 0.000001 AND high_fence + 0.000001
)
SELECT count(amount) AS amount_count, min(amount) AS min_amount, (SELECT q1 FROM chain_box) AS q1,
       (SELECT median_amount FROM chain_box) AS median_amount, (SELECT q3 FROM chain_box) AS q3,
       max(amount) AS max_amount, (SELECT min(amount) FROM ordinary) AS lower_whisker,
       (SELECT max(amount) FROM ordinary) AS upper_whisker,
       count(amount) - (SELECT count(*) FROM ordinary) AS outlier_count
FROM read_headers
