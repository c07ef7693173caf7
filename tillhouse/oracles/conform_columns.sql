-- conform_columns: rows the job of the same name returns, stated in DuckDB SQL.
SELECT file_name, CAST(pos AS INTEGER) AS position, source_name,
       CASE source_name WHEN 'item_code' THEN 'product_code' WHEN 'quantity' THEN 'qty'
            WHEN 'rate' THEN 'unit_price' WHEN 'type' THEN 'line_type' WHEN 'txn_time' THEN 'ts'
            WHEN 'bill_no' THEN 'bill_no' WHEN 'line_no' THEN 'line_no' WHEN 'product_code' THEN 'product_code'
            WHEN 'qty' THEN 'qty' WHEN 'unit_price' THEN 'unit_price' WHEN 'line_type' THEN 'line_type'
            WHEN 'ts' THEN 'ts' END AS canonical_name
FROM (
    SELECT file_name, generate_subscripts(parts, 1) AS pos, unnest(parts) AS source_name
    FROM (SELECT file_name,
                 string_split(raw_header, CASE WHEN dialect = 'semicolon' THEN ';' ELSE ',' END) AS parts
          FROM hdr_dialect)
)
