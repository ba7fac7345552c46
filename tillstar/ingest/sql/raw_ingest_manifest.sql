-- uses: source_files
SELECT path, file_name, table_name, size_bytes,
       len(string_split(path, '/')) = 2 AS top_level,
       row_number() OVER (ORDER BY path) AS file_no,
       count(*) OVER () AS total_files,
       CAST(sum(size_bytes) OVER () AS BIGINT) AS total_bytes
FROM source_files
