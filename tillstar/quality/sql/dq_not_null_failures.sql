-- uses: star_rows
SELECT model, cell.key AS column_name, surrogate_key, source_id
FROM (SELECT *, unnest(map_entries(required_values)) AS cell FROM star_rows)
WHERE cell.value IS NULL
