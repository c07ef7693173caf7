-- build_fact_sales: rows the job of the same name returns, stated in DuckDB SQL.
SELECT store_id, business_date, ts, bill_no, line_no, product_code, qty, unit_price, line_type, source_file, CAST(strftime(business_date, '%Y%m%d') AS INTEGER) AS date_key FROM lake
