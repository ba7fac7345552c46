-- uses: keyed_lines
SELECT * EXCLUDE (export_date) FROM keyed_lines
QUALIFY export_date = min(export_date) OVER (PARTITION BY order_item_sk)
