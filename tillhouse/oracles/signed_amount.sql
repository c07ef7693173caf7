-- signed_amount: rows the job of the same name returns, stated in DuckDB SQL.
SELECT store_id, bill_no, line_no, line_type, CAST(net AS DECIMAL(31,5)) AS amount FROM signed
