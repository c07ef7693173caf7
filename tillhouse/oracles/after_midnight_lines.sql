-- after_midnight_lines: rows the job of the same name returns, stated in DuckDB SQL.
SELECT store_id, bill_no, line_no, business_date, ts,
       CAST(date_diff('day', business_date, CAST(ts AS DATE)) AS INTEGER) AS day_offset
FROM lake WHERE ts IS NOT NULL AND CAST(ts AS DATE) <> business_date
