-- partition_row_counts: rows the job of the same name returns, stated in DuckDB SQL.
SELECT CAST(year(business_date) AS INTEGER) AS year, CAST(month(business_date) AS INTEGER) AS month, store_id AS store, count(*) AS rows FROM lake GROUP BY ALL
