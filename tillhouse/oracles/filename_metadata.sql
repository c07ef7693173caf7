-- filename_metadata: rows the job of the same name returns, stated in DuckDB SQL.
SELECT file_name,
       regexp_replace(file_name, '[.][^.]*$', '') AS stem,
       CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '[.]([^.]*)$', 1)) END AS extension,
       string_split(regexp_replace(file_name, '[.][^.]*$', ''), '_')[2] AS store_id,
       CASE WHEN regexp_full_match(string_split(regexp_replace(file_name, '[.][^.]*$', ''), '_')[3], '[0-9]{8}')
            THEN CAST(try_strptime(string_split(regexp_replace(file_name, '[.][^.]*$', ''), '_')[3], '%Y%m%d') AS DATE)
       END AS business_date
FROM drop_files
