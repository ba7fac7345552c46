-- uses: current_orders, current_lines, current_payments, current_reviews
SELECT 'dim_orders' AS model, NULL::DECIMAL(18, 2) AS amount, row(*COLUMNS(* EXCLUDE (export_date)))::TEXT AS version
FROM current_orders
UNION ALL SELECT 'fact_order_items', price, row(*COLUMNS(* EXCLUDE (export_date)))::TEXT FROM current_lines
UNION ALL SELECT 'fact_order_payments', payment_value, row(*COLUMNS(* EXCLUDE (export_date)))::TEXT
FROM current_payments
UNION ALL SELECT 'fact_order_reviews', NULL,
                 row(*COLUMNS(* EXCLUDE (export_date, review_comment_title, review_comment_message)))::TEXT
FROM current_reviews
