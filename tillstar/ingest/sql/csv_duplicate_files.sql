-- uses: source_files
SELECT path, table_name,
       first_value(path) OVER (PARTITION BY table_name, content ORDER BY modified_at, path) AS original_path,
       size_bytes,
       count(*) OVER (PARTITION BY table_name, content) AS copy_count
FROM source_files
WHERE content <> ''
QUALIFY path <> original_path
