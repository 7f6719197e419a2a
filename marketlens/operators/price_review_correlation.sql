WITH p AS (SELECT category, item_price_brl, avg_review_score FROM fact_c
WHERE item_price_brl IS NOT NULL AND avg_review_score IS NOT NULL)
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
       CASE WHEN stddev_samp(item_price_brl) = 0 OR stddev_samp(avg_review_score) = 0 THEN NULL
            ELSE covar_samp(item_price_brl, avg_review_score) / (stddev_samp(item_price_brl) * stddev_samp(avg_review_score)) END AS price_review_corr
FROM p
