-- uses: buyer_purchases
WITH members AS (
    SELECT customer_unique_id, date_trunc('month', min(order_purchase_timestamp))::DATE AS cohort_month
    FROM buyer_purchases GROUP BY customer_unique_id
), cohorts AS (
    SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, order_purchase_timestamp)::INTEGER AS months_since,
       count(DISTINCT customer_unique_id) AS active_buyers, count(*) AS order_count, cohort_size,
       count(DISTINCT customer_unique_id) / cohort_size AS retention
FROM buyer_purchases JOIN members USING (customer_unique_id) JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
