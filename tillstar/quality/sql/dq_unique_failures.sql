-- uses: star_rows
SELECT model, cell.key AS column_name, cell.value AS key_value, count(*) AS row_count
FROM (SELECT model, unnest(map_entries(unique_values)) AS cell FROM star_rows)
WHERE cell.value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
