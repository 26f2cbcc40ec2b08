WITH ranked AS (
    SELECT item_count, amount,
           rank() OVER (ORDER BY item_count) + (count(*) OVER (PARTITION BY item_count) - 1) / 2 AS item_rank,
           rank() OVER (ORDER BY amount) + (count(*) OVER (PARTITION BY amount) - 1) / 2 AS amount_rank
    FROM sized_headers WHERE amount IS NOT NULL
)
SELECT count(*) AS transaction_count, nullif(corr(item_count, amount), 'NaN') AS pearson,
       nullif(corr(item_rank, amount_rank), 'NaN') AS spearman
FROM ranked
