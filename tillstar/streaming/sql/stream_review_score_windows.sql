WITH ratings AS (
    SELECT DISTINCT review_id, order_id, review_score, review_answer_timestamp FROM raw_order_reviews
    WHERE review_score BETWEEN 1 AND 5 AND review_answer_timestamp IS NOT NULL
)
SELECT first_day::TIMESTAMP AS window_start, (first_day + 7)::TIMESTAMP AS window_end, count(*) AS rating_count,
       count(*) FILTER (review_score <= 2) AS low_count, avg(review_score) AS mean_score
FROM (SELECT review_score, review_answer_timestamp::DATE - unnest(range(7))::INTEGER AS first_day FROM ratings)
GROUP BY first_day
