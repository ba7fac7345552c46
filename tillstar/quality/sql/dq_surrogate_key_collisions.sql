-- uses: dim_customer_address, dim_seller
SELECT model, surrogate_key, count(DISTINCT [id, zip, city, state]) AS variant_count, count(*) AS row_count
FROM (
    SELECT 'dim_customer_address', * FROM dim_customer_address UNION ALL SELECT 'dim_seller', * FROM dim_seller
) AS addresses (model, surrogate_key, id, zip, city, state)
GROUP BY ALL
HAVING variant_count > 1
