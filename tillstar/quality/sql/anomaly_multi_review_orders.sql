-- uses: current_reviews
SELECT order_id, count(*) AS review_count, min(review_score) AS min_score, max(review_score) AS max_score,
       first(review_score ORDER BY review_answer_timestamp NULLS FIRST, review_id)
           FILTER (review_score IS NOT NULL) AS first_score,
       last(review_score ORDER BY review_answer_timestamp NULLS FIRST, review_id)
           FILTER (review_score IS NOT NULL) AS last_score,
       count(DISTINCT review_score) > 1 AS score_changed
FROM current_reviews
GROUP BY order_id
HAVING count(*) > 1
