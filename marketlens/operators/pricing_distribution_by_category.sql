SELECT category, item_price_brl, avg_review_score FROM fact_c
WHERE item_price_brl IS NOT NULL AND avg_review_score IS NOT NULL
