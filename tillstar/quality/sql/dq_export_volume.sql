WITH sightings (source_table, export_date, first_export) AS (
    SELECT 'raw_orders', export_date, min(export_date) OVER (PARTITION BY order_id)
    FROM (SELECT DISTINCT order_id, export_date FROM raw_orders)
    UNION ALL SELECT 'raw_order_items', export_date, min(export_date) OVER (PARTITION BY order_id, order_item_id)
    FROM (SELECT DISTINCT order_id, order_item_id, export_date FROM raw_order_items)
    UNION ALL SELECT 'raw_order_payments', export_date, min(export_date) OVER (PARTITION BY order_id, payment_sequential)
    FROM (SELECT DISTINCT order_id, payment_sequential, export_date FROM raw_order_payments)
    UNION ALL SELECT 'raw_order_reviews', export_date, min(export_date) OVER (PARTITION BY review_id, order_id)
    FROM (SELECT DISTINCT review_id, order_id, export_date FROM raw_order_reviews)
), expected AS (
    SELECT unnest(['raw_orders', 'raw_order_items', 'raw_order_payments', 'raw_order_reviews']) AS source_table, *
    FROM (SELECT DISTINCT export_date FROM sightings)
), volumes AS (
    SELECT source_table, export_date, count(*) FILTER (first_export = export_date) AS new_keys,
           CAST(export_date - lag(export_date) OVER (PARTITION BY source_table ORDER BY export_date) AS INTEGER)
               AS days_covered
    FROM expected LEFT JOIN sightings USING (source_table, export_date)
    GROUP BY source_table, export_date
), rates AS (
    SELECT *, new_keys / days_covered AS new_keys_per_day FROM volumes
), changes AS (
    SELECT *, new_keys_per_day / (
        SELECT median(other.new_keys_per_day) FROM rates other
        WHERE other.source_table = own.source_table AND other.export_date <> own.export_date AND other.new_keys > 0
    ) AS change
    FROM rates own
)
SELECT *, CASE WHEN new_keys = 0 OR change NOT BETWEEN 0.25 AND 4 THEN 'fail'
               WHEN change IS NULL THEN 'unchecked' ELSE 'pass' END AS status
FROM changes
