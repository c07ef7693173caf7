-- read_csv_epoch: rows the job of the same name returns, stated in DuckDB SQL.
SELECT store_id, business_date, ts, bill_no, line_no, product_code, qty, unit_price, line_type, source_file, source_row FROM union_rows WHERE format = 'csv' AND dialect = 'epoch'
