-- uses: line_totals, payment_totals
SELECT order_id, paid_total, price_total, freight_total, paid_total - price_total AS difference,
       paid_total = price_total + freight_total AS explained_by_freight
FROM line_totals JOIN payment_totals USING (order_id)
WHERE paid_total <> price_total
