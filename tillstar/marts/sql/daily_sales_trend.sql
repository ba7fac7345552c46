-- uses: current_orders, line_totals
WITH sales AS (
    SELECT order_purchase_timestamp::DATE AS purchase_date, order_id, price_total
    FROM current_orders LEFT JOIN line_totals USING (order_id)
), calendar AS (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE AS purchase_date
    FROM sales
), days AS (
    SELECT purchase_date, count(order_id) AS order_count, coalesce(sum(price_total), 0) AS revenue
    FROM calendar LEFT JOIN sales USING (purchase_date) GROUP BY purchase_date
)
SELECT *,
       (SELECT sum(revenue) FROM days e WHERE d.purchase_date - e.purchase_date BETWEEN 0 AND 6) AS revenue_7d,
       (SELECT sum(revenue) FROM days e WHERE e.purchase_date <= d.purchase_date) AS revenue_to_date,
       (SELECT sum(revenue) FROM days e WHERE e.purchase_date = d.purchase_date - 364) AS revenue_year_ago
FROM days d
