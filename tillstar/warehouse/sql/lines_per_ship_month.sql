-- uses: fact_order_items
SELECT date_trunc('month', shipping_limit_date)::DATE AS ship_month, count(*) AS row_count,
       count(DISTINCT order_item_sk) AS distinct_keys, coalesce(sum(price), 0) AS price_total
FROM fact_order_items
GROUP BY 1
