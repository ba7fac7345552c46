WITH checked (source_table, column_name, checked_rows, outsiders) AS (
    SELECT 'raw_customers', 'customer_zip_code_prefix', count(v), list(v ORDER BY v) FILTER (NOT ok)::TEXT[]
    FROM (SELECT customer_zip_code_prefix AS v, v SIMILAR TO '[0-9]{5}' AS ok FROM raw_customers)
    UNION ALL
    SELECT 'raw_customers', 'customer_state', count(v), list(v ORDER BY v) FILTER (NOT ok)::TEXT[]
    FROM (SELECT customer_state AS v, v SIMILAR TO '[A-Z]{2}' AS ok FROM raw_customers)
    UNION ALL
    SELECT 'raw_sellers', 'seller_zip_code_prefix', count(v), list(v ORDER BY v) FILTER (NOT ok)::TEXT[]
    FROM (SELECT seller_zip_code_prefix AS v, v SIMILAR TO '[0-9]{5}' AS ok FROM raw_sellers)
    UNION ALL
    SELECT 'raw_sellers', 'seller_state', count(v), list(v ORDER BY v) FILTER (NOT ok)::TEXT[]
    FROM (SELECT seller_state AS v, v SIMILAR TO '[A-Z]{2}' AS ok FROM raw_sellers)
    UNION ALL
    SELECT 'raw_orders', 'order_status', count(v), list(v ORDER BY v) FILTER (NOT ok)::TEXT[]
    FROM (SELECT order_status AS v,
                 v IN ('created', 'approved', 'invoiced', 'shipped', 'delivered', 'canceled', 'unavailable') AS ok
          FROM raw_orders)
    UNION ALL
    SELECT 'raw_order_payments', 'payment_type', count(v), list(v ORDER BY v) FILTER (NOT ok)::TEXT[]
    FROM (SELECT payment_type AS v,
                 v IN ('credit_card', 'bank_slip', 'wallet', 'debit_card', 'voucher') AS ok
          FROM raw_order_payments)
    UNION ALL
    SELECT 'raw_order_payments', 'payment_installments', count(v), list(v ORDER BY v) FILTER (NOT ok)::TEXT[]
    FROM (SELECT payment_installments AS v, v > 0 AS ok FROM raw_order_payments)
    UNION ALL
    SELECT 'raw_order_payments', 'payment_value', count(v), list(v ORDER BY v) FILTER (NOT ok)::TEXT[]
    FROM (SELECT payment_value AS v, v > 0 AS ok FROM raw_order_payments)
    UNION ALL
    SELECT 'raw_order_items', 'price', count(v), list(v ORDER BY v) FILTER (NOT ok)::TEXT[]
    FROM (SELECT price AS v, v > 0 AS ok FROM raw_order_items)
    UNION ALL
    SELECT 'raw_order_items', 'freight_value', count(v), list(v ORDER BY v) FILTER (NOT ok)::TEXT[]
    FROM (SELECT freight_value AS v, v >= 0 AS ok FROM raw_order_items)
    UNION ALL
    SELECT 'raw_order_reviews', 'review_score', count(v), list(v ORDER BY v) FILTER (NOT ok)::TEXT[]
    FROM (SELECT review_score AS v, v BETWEEN 1 AND 5 AS ok FROM raw_order_reviews)
)
SELECT source_table, column_name, checked_rows, coalesce(len(outsiders), 0) AS failures, outsiders[1] AS example,
       if(failures > 0, 'fail', 'pass') AS status
FROM checked
