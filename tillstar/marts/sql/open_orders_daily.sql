-- uses: current_orders, current_customers
WITH book AS (
    SELECT upper(customer_state) AS customer_state, order_purchase_timestamp::DATE AS purchased,
           order_delivered_customer_date::DATE AS delivered, order_estimated_delivery_date::DATE AS promised
    FROM current_orders LEFT JOIN current_customers USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL AND coalesce(lower(order_status), '') NOT IN ('canceled', 'unavailable')
), daily AS (
    SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS backlog_date
    FROM (SELECT *, min(purchased) OVER () AS first_day, max(purchased) OVER () AS last_day FROM book)
)
SELECT customer_state, backlog_date, count(*) FILTER (is_open) AS open_count,
       count(*) FILTER (is_open AND promised < backlog_date) AS overdue_count
FROM (SELECT *, purchased <= backlog_date AND (delivered IS NULL OR delivered > backlog_date) AS is_open FROM daily)
GROUP BY ALL
