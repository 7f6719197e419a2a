WITH told AS (
    SELECT review_id, order_id, review_score AS score,
           regexp_extract_all(lower(concat_ws(' ', review_comment_title, review_comment_message)), '[\p{L}\p{M}]+') AS words
    FROM stg_reviews WHERE review_score IS NOT NULL
), placed AS (
    SELECT DISTINCT category, review_id, order_id, score, words FROM told JOIN fact_c USING (order_id) WHERE len(words) > 0
), total AS (SELECT category, COUNT(*) AS n, SUM(score) AS s FROM placed GROUP BY 1
), word AS (
    SELECT category, word, COUNT(*) AS n, SUM(score) AS s
    FROM (SELECT category, score, unnest(list_distinct(words)) AS word FROM placed) GROUP BY 1, 2
)
SELECT category, word, w.n AS reviews, w.s / w.n AS avg_score_with,
       CASE WHEN t.n > w.n THEN (t.s - w.s) / (t.n - w.n) END AS avg_score_without
FROM word w JOIN total t USING (category)
