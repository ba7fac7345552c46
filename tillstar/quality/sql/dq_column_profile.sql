WITH texts AS (
    SELECT 'raw_orders' AS source_table, * FROM (SELECT COLUMNS(*)::TEXT FROM raw_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
    UNION ALL
    SELECT 'raw_order_items', * FROM (SELECT COLUMNS(*)::TEXT FROM raw_order_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
    UNION ALL
    SELECT 'raw_order_payments', * FROM (SELECT COLUMNS(*)::TEXT FROM raw_order_payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
), tallies AS (
    SELECT source_table, export_date::DATE AS export_date, column_name, cell, count(*) AS n,
           CASE WHEN column_name IN ('order_item_id', 'price', 'freight_value', 'payment_sequential',
                                     'payment_installments', 'payment_value')
                THEN try_cast(cell AS DECIMAL(38, 2)) END AS amount
    FROM texts
    GROUP BY ALL
)
SELECT source_table, export_date, column_name,
       coalesce(max(n) FILTER (cell IS NULL), 0) AS null_count,
       count(cell) AS distinct_count,
       first(cell ORDER BY amount, cell) FILTER (cell IS NOT NULL) AS min_value,
       last(cell ORDER BY amount, cell) FILTER (cell IS NOT NULL) AS max_value,
       first(cell ORDER BY n DESC, amount, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM tallies
GROUP BY ALL
