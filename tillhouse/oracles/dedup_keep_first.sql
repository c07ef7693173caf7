-- dedup_keep_first: rows the job of the same name returns, stated in DuckDB SQL.
SELECT store_id, business_date, ts, bill_no, line_no, product_code, qty, unit_price, line_type, source_file, source_row FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, bill_no, line_no ORDER BY source_file, source_row) AS rn
    FROM union_rows
) WHERE rn = 1
