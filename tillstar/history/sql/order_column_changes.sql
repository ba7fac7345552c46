SELECT order_id, export_date::DATE AS export_date, column_name,
       lag(export_date::DATE) OVER exports AS previous_export, lag(new_value) OVER exports AS old_value, new_value
FROM (SELECT DISTINCT COLUMNS(*)::TEXT FROM raw_orders)
UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (order_id, export_date))))
WINDOW exports AS (PARTITION BY order_id, column_name ORDER BY export_date)
QUALIFY previous_export IS NOT NULL AND old_value IS DISTINCT FROM new_value
