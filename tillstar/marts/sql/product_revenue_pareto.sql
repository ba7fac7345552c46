-- uses: current_lines
WITH ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(revenue) OVER best AS earned, sum(revenue) OVER () AS overall
    FROM (SELECT product_id, sum(price) AS revenue FROM current_lines WHERE product_id IS NOT NULL GROUP BY ALL)
    WHERE revenue > 0
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, revenue_rank, earned::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN (earned - revenue) * 5 < overall * 4 THEN 'A'
            WHEN (earned - revenue) * 20 < overall * 19 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
