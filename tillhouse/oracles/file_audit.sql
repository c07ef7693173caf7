-- file_audit: rows the job of the same name returns, stated in DuckDB SQL.
, csv_files AS (SELECT file_name FROM manifest WHERE format = 'csv'),
audit_hdr AS (
    SELECT file_name, CASE WHEN contains(raw_header, ';') THEN ';' ELSE ',' END AS sep,
           string_split(raw_header, CASE WHEN contains(raw_header, ';') THEN ';' ELSE ',' END) AS cols
    FROM hdr_clean
),
audit_lines AS (
    SELECT d.file_name, d.line_index,
           len(CASE WHEN h.sep = ';' THEN regexp_extract_all(';' || d.text, ';("(?:[^"]|"")*"|[^;]*)', 1)
                    ELSE regexp_extract_all(',' || d.text, ',("(?:[^"]|"")*"|[^,]*)', 1) END) AS width,
           len(h.cols) AS header_width
    FROM data_lines d JOIN audit_hdr h USING (file_name)
),
per_file AS (SELECT file_name, count(*) AS n, max(width > header_width) AS too_wide FROM audit_lines GROUP BY 1),
audit AS (
    SELECT c.file_name,
           CASE WHEN h.file_name IS NULL OR coalesce(p.too_wide, false) THEN NULL ELSE coalesce(p.n, 0) END AS rows,
           CASE WHEN h.file_name IS NULL OR coalesce(p.too_wide, false) THEN 'unreadable'
                WHEN NOT list_contains(h.cols, 'line_type') THEN 'missing_line_type'
                ELSE 'ok' END AS status
    FROM csv_files c LEFT JOIN audit_hdr h USING (file_name) LEFT JOIN per_file p USING (file_name)
)
SELECT file_name, CAST(rows AS BIGINT) AS rows, status FROM audit
