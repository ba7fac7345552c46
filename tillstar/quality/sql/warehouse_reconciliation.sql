-- uses: dim_orders, fact_order_items, fact_order_payments, fact_order_reviews, current_versions
WITH stored (model, sk, amount, version) AS (
    SELECT 'dim_orders', order_sk, NULL, row(*COLUMNS(* EXCLUDE (order_sk)))::TEXT FROM dim_orders
    UNION ALL SELECT 'fact_order_items', order_item_sk, price,
                     row(*COLUMNS(* EXCLUDE (order_item_sk, customer_id)))::TEXT FROM fact_order_items
    UNION ALL SELECT 'fact_order_payments', order_payment_sk, payment_value,
                     row(*COLUMNS(* EXCLUDE (order_payment_sk)))::TEXT FROM fact_order_payments
    UNION ALL SELECT 'fact_order_reviews', order_review_sk, NULL,
                     row(*COLUMNS(* EXCLUDE (order_review_sk)))::TEXT FROM fact_order_reviews
), judged (model, amount, part, one) AS (
    SELECT model, amount,
           CASE WHEN row_number() OVER (PARTITION BY model, version, sk) > 1 THEN 'repeat'
                WHEN sk > min(sk) OVER (PARTITION BY model, version) THEN 'late_order_double'
                WHEN EXISTS (FROM current_versions c WHERE c.model = s.model AND c.version = s.version) THEN 'current'
                ELSE 'superseded' END, 1
    FROM stored s
    UNION ALL SELECT model, amount, 'missing', 1 FROM current_versions ANTI JOIN stored USING (model, version)
), expected AS (
    SELECT model, unnest(['current', 'superseded', 'late_order_double', 'repeat', 'missing']) AS part
    FROM (VALUES ('dim_orders'), ('fact_order_items'), ('fact_order_payments'), ('fact_order_reviews')) m (model)
)
SELECT model, part, count(one) AS row_count,
       CASE WHEN model IN ('fact_order_items', 'fact_order_payments') THEN coalesce(sum(amount), 0) END AS amount
FROM expected LEFT JOIN judged USING (model, part)
GROUP BY model, part
