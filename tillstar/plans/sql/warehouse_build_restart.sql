-- uses: keyed_orders, keyed_lines, keyed_payments, keyed_reviews
WITH offered AS (
    SELECT 'dim_orders' AS model, order_sk AS sk, export_date FROM keyed_orders
    UNION ALL SELECT 'fact_order_items', order_item_sk, export_date FROM keyed_lines
    UNION ALL SELECT 'fact_order_payments', order_payment_sk, export_date FROM keyed_payments
    UNION ALL SELECT 'fact_order_reviews', order_review_sk, export_date FROM keyed_reviews
), loads AS (
    SELECT model, export_date, count(*) AS batch_rows,
           count(*) FILTER (unseen) AS rows_added, count(*) FILTER (NOT unseen) AS rows_skipped
    FROM (SELECT *, export_date = min(export_date) OVER (PARTITION BY model, sk) AS unseen FROM offered)
    GROUP BY ALL
)
SELECT *, CAST(sum(rows_added) OVER (PARTITION BY model ORDER BY export_date) AS BIGINT) AS table_rows FROM loads
