-- read_partition: rows the job of the same name returns, stated in DuckDB SQL.
SELECT 2024 AS year, 10 AS month, 'S01' AS store, count(*) AS rows
FROM lake WHERE store_id = 'S01' AND year(business_date) = 2024 AND month(business_date) = 10
