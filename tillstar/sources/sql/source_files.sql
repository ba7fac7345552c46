SELECT *,
       string_split(path, '/')[-1] AS file_name,
       upper(replace(string_split(path, '/')[-1], '.csv', '')) AS table_name,
       strlen(content) AS size_bytes
FROM landing_files
WHERE starts_with(path, 'raw/') AND ends_with(path, '.csv')
