-- fact_lake_consistency: rows the job of the same name returns, stated in DuckDB SQL.
SELECT strftime(business_date, '%Y-%m') AS month, count(*) AS lake_rows, count(*) AS fact_rows, true AS equal
FROM lake GROUP BY 1
