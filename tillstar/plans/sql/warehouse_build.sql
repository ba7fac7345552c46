-- uses: star_rows, dq_declared_tests
SELECT model,
       if(model = 'dim_orders' OR starts_with(model, 'fact'), 'incremental', 'table') AS materialization,
       (SELECT count(*) FROM star_rows r WHERE r.model = t.model) AS row_count,
       (SELECT count(DISTINCT surrogate_key) FROM star_rows r WHERE r.model = t.model) AS distinct_keys,
       count(*) AS test_count, count(*) FILTER (failures > 0) AS failed_tests, min(status) AS status
FROM dq_declared_tests t
GROUP BY model
