-- uses: star_rows, declared_columns
SELECT upper(model) AS table_name, starts_with(model, 'dim') AS present,
       if(starts_with(model, 'dim'), (SELECT count(*) FROM star_rows r WHERE r.model = d.model), NULL) AS row_count
FROM declared_columns d
