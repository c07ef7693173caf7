-- Common table expressions restating a load of the landing folder in DuckDB:
-- manifest, file-name metadata, CSV layouts, parsed lines, validation,
-- the union of all accepted lines and the first-wins deduplicated lake lines.
manifest AS (
    SELECT file_name,
           CASE WHEN ends_with(file_name, '.csv') THEN 'csv' ELSE 'parquet' END AS format,
           size_bytes, modified_at
    FROM drop_files
    WHERE ends_with(file_name, '.csv') OR ends_with(file_name, '.parquet')
),
named AS (
    SELECT *, string_split(regexp_replace(file_name, '[.][^.]*$', ''), '_') AS toks
    FROM manifest
),
meta AS (
    SELECT * EXCLUDE (toks),
           len(toks) AS ntok,
           toks[2] AS store_id,
           CASE WHEN regexp_full_match(toks[3], '[0-9]{8}')
                THEN CAST(try_strptime(toks[3], '%Y%m%d') AS DATE) END AS business_date
    FROM named
),
hdr AS (
    SELECT DISTINCT file_name, text FROM drop_lines
    WHERE line_index = 0 AND ends_with(file_name, '.csv')
),
hdr_clean AS (
    SELECT file_name,
           CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS raw_header
    FROM hdr
),
hdr_dialect AS (
    SELECT file_name, raw_header,
           CASE WHEN contains(trim(raw_header), ';') THEN 'semicolon'
                WHEN starts_with(trim(raw_header), 'ts,bill_no') THEN 'epoch'
                ELSE 'standard' END AS dialect
    FROM hdr_clean
),
hdr_names AS (
    SELECT file_name, dialect,
           CASE WHEN dialect = 'semicolon' THEN ';' ELSE ',' END AS sep,
           list_transform(string_split(raw_header, CASE WHEN dialect = 'semicolon' THEN ';' ELSE ',' END),
               lambda n: CASE n WHEN 'item_code' THEN 'product_code' WHEN 'quantity' THEN 'qty'
                           WHEN 'rate' THEN 'unit_price' WHEN 'type' THEN 'line_type'
                           WHEN 'txn_time' THEN 'ts'
                           WHEN 'bill_no' THEN 'bill_no' WHEN 'line_no' THEN 'line_no'
                           WHEN 'product_code' THEN 'product_code' WHEN 'qty' THEN 'qty'
                           WHEN 'unit_price' THEN 'unit_price' WHEN 'line_type' THEN 'line_type'
                           WHEN 'ts' THEN 'ts' ELSE '' END) AS names
    FROM hdr_dialect
),
layout AS (
    SELECT file_name, dialect, sep, len(names) AS header_width,
           coalesce(list_position(names, 'bill_no'), 0) AS p_bill,
           coalesce(list_position(names, 'line_no'), 0) AS p_line,
           coalesce(list_position(names, 'product_code'), 0) AS p_code,
           coalesce(list_position(names, 'qty'), 0) AS p_qty,
           coalesce(list_position(names, 'unit_price'), 0) AS p_price,
           coalesce(list_position(names, 'line_type'), 0) AS p_type,
           coalesce(list_position(names, 'ts'), 0) AS p_ts
    FROM hdr_names
),
data_lines AS (
    SELECT DISTINCT file_name, line_index, text FROM drop_lines WHERE line_index >= 1
),
split_lines AS (
    SELECT d.file_name, d.line_index, y.*  EXCLUDE (file_name),
           list_transform(
               CASE WHEN y.sep = ';'
                    THEN regexp_extract_all(';' || d.text, ';("(?:[^"]|"")*"|[^;]*)', 1)
                    ELSE regexp_extract_all(',' || d.text, ',("(?:[^"]|"")*"|[^,]*)', 1) END,
               lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                         THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS f
    FROM data_lines d JOIN layout y USING (file_name)
),
raw_fields AS (
    SELECT file_name, line_index, dialect, header_width, len(f) AS width,
           CASE WHEN p_bill > 0 THEN nullif(f[p_bill], '') END AS bill_no,
           CASE WHEN p_line > 0 THEN nullif(f[p_line], '') END AS r_line,
           CASE WHEN p_code > 0 THEN nullif(f[p_code], '') END AS product_code,
           CASE WHEN p_qty > 0 THEN nullif(f[p_qty], '') END AS r_qty,
           CASE WHEN p_price > 0 THEN nullif(f[p_price], '') END AS r_price,
           CASE WHEN p_type > 0 THEN nullif(f[p_type], '') END AS line_type,
           CASE WHEN p_ts > 0 THEN nullif(f[p_ts], '') END AS r_ts
    FROM split_lines
),
csv_parsed AS (
    SELECT *,
           CASE WHEN dialect = 'semicolon' THEN
                    CASE WHEN regexp_full_match(r_ts, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                         THEN try_strptime(r_ts, '%d-%m-%Y %H:%M:%S') END
                WHEN dialect = 'epoch' THEN
                    CASE WHEN regexp_full_match(r_ts, '[+-]?[0-9]{1,12}')
                         THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(r_ts AS BIGINT)) END
                ELSE
                    CASE WHEN regexp_full_match(r_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                         THEN try_strptime(replace(r_ts, 'T', ' '), '%Y-%m-%d %H:%M:%S') END
           END AS ts,
           CASE WHEN regexp_full_match(r_line, '[+-]?[0-9]+') THEN TRY_CAST(r_line AS INTEGER) END AS line_no,
           CASE WHEN regexp_full_match(r_qty, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN TRY_CAST(r_qty AS DECIMAL(12,3)) END AS qty,
           CASE WHEN regexp_full_match(r_price, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN TRY_CAST(r_price AS DECIMAL(18,2)) END AS unit_price
    FROM raw_fields
),
csv_bad AS (
    SELECT DISTINCT file_name FROM csv_parsed
    WHERE width > header_width
       OR (r_ts IS NOT NULL AND ts IS NULL)
       OR (r_line IS NOT NULL AND line_no IS NULL)
       OR (r_qty IS NOT NULL AND qty IS NULL)
       OR (r_price IS NOT NULL AND unit_price IS NULL)
),
pq_parsed AS (
    SELECT file_name, row_index, bill_no, product_code, line_type,
           CASE WHEN ts_epoch IS NOT NULL
                THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts_epoch)
                WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(ts_text, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts,
           coalesce(CAST(ts_epoch AS VARCHAR), ts_text) AS r_ts,
           ts_epoch, ts_text,
           line_no AS r_line, TRY_CAST(line_no AS INTEGER) AS line_no,
           qty AS r_qty, TRY_CAST(CAST(qty AS VARCHAR) AS DECIMAL(12,3)) AS qty,
           unit_price AS r_price, TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(18,2)) AS unit_price
    FROM drop_records
),
pq_bad AS (
    SELECT DISTINCT file_name FROM pq_parsed
    WHERE (ts_epoch IS NULL AND ts_text IS NOT NULL AND ts IS NULL)
       OR (r_line IS NOT NULL AND line_no IS NULL)
       OR (r_qty IS NOT NULL AND qty IS NULL)
       OR (r_price IS NOT NULL AND unit_price IS NULL)
),
checks AS (
    SELECT m.file_name, m.format, m.size_bytes, m.modified_at, m.store_id, m.business_date, y.dialect,
           CASE WHEN m.ntok < 3 OR m.business_date IS NULL THEN 'bad_name'
                WHEN m.size_bytes = 0 OR (m.format = 'csv' AND y.file_name IS NULL) THEN 'empty'
                WHEN m.format = 'csv' AND (y.p_bill = 0 OR y.p_line = 0 OR y.p_code = 0 OR y.p_qty = 0
                                           OR y.p_price = 0 OR y.p_type = 0 OR y.p_ts = 0) THEN 'missing_column'
                WHEN cb.file_name IS NOT NULL OR pb.file_name IS NOT NULL THEN 'bad_value'
           END AS reason
    FROM meta m
    LEFT JOIN layout y USING (file_name)
    LEFT JOIN csv_bad cb USING (file_name)
    LEFT JOIN pq_bad pb USING (file_name)
),
accepted AS (
    SELECT * FROM checks WHERE reason IS NULL
),
union_rows AS (
    SELECT a.store_id, a.business_date, p.ts, p.bill_no, p.line_no, p.product_code, p.qty, p.unit_price,
           p.line_type, p.file_name AS source_file, CAST(p.line_index AS INTEGER) AS source_row,
           p.r_ts AS raw_ts, a.dialect, a.format
    FROM csv_parsed p JOIN accepted a USING (file_name)
    UNION ALL
    SELECT a.store_id, a.business_date, q.ts, q.bill_no, q.line_no, q.product_code, q.qty, q.unit_price,
           q.line_type, q.file_name AS source_file, CAST(q.row_index + 1 AS INTEGER) AS source_row,
           q.r_ts AS raw_ts, a.dialect, a.format
    FROM pq_parsed q JOIN accepted a USING (file_name)
),
lake AS (
    SELECT store_id, business_date, ts, bill_no, line_no, product_code, qty, unit_price, line_type, source_file
    FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id, bill_no, line_no
                                     ORDER BY source_file, source_row) AS rn
        FROM union_rows
    ) WHERE rn = 1
),
signed AS (
    SELECT *, qty * unit_price AS billed,
           CASE WHEN upper(line_type) IN ('SALE', 'RETURN') THEN qty * unit_price
                WHEN upper(line_type) = 'DISCOUNT' THEN -abs(qty * unit_price)
                ELSE 0 END AS net
    FROM lake
)
