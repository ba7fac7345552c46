-- uses: purchased_lines, seller_ratings
WITH standings AS (
    SELECT DISTINCT seller_id, review_answer_timestamp, count(*) OVER so_far AS reviews,
           avg(review_score) OVER so_far AS mean_score
    FROM seller_ratings
    WHERE review_answer_timestamp IS NOT NULL
    WINDOW so_far AS (PARTITION BY seller_id ORDER BY review_answer_timestamp)
)
SELECT p.*, coalesce(reviews, 0) AS prior_reviews, mean_score AS prior_mean_score
FROM (SELECT DISTINCT order_id, seller_id, order_purchase_timestamp FROM purchased_lines WHERE seller_id IS NOT NULL) p
ASOF LEFT JOIN standings s ON p.seller_id = s.seller_id AND order_purchase_timestamp > review_answer_timestamp
