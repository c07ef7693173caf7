-- late_drops: rows the job of the same name returns, stated in DuckDB SQL.
SELECT file_name, business_date, modified_at,
       CAST(date_diff('day', business_date, CAST(timezone('UTC', modified_at) AS DATE)) AS INTEGER) AS days_late
FROM meta
WHERE business_date IS NOT NULL
  AND date_diff('day', business_date, CAST(timezone('UTC', modified_at) AS DATE)) > 2
