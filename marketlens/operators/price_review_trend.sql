WITH p AS (SELECT category, item_price_brl, avg_review_score FROM fact_c
WHERE item_price_brl IS NOT NULL AND avg_review_score IS NOT NULL)
SELECT CAST(COUNT(*) AS BIGINT) AS n, regr_slope(avg_review_score, item_price_brl) AS slope,
       regr_intercept(avg_review_score, item_price_brl) AS intercept, regr_r2(avg_review_score, item_price_brl) AS r_squared
FROM p
