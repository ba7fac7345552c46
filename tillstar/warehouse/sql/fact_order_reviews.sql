-- uses: keyed_reviews
SELECT * EXCLUDE (export_date) FROM keyed_reviews
QUALIFY export_date = min(export_date) OVER (PARTITION BY order_review_sk)
