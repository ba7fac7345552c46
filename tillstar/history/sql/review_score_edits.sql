WITH steps AS (
    SELECT order_id, lag(review_score) OVER exports AS old_score, review_score AS new_score,
           export_date - lag(export_date) OVER exports AS days
    FROM (SELECT DISTINCT review_id, order_id, export_date, review_score FROM raw_order_reviews)
    WINDOW exports AS (PARTITION BY review_id, order_id ORDER BY export_date)
)
SELECT old_score, new_score, count(*) AS edit_count, count(DISTINCT order_id) AS order_count, avg(days) AS mean_days
FROM steps
WHERE days IS NOT NULL AND old_score IS DISTINCT FROM new_score
GROUP BY ALL
