-- orphan_store_lines: rows the job of the same name returns, stated in DuckDB SQL.
SELECT store_id, count(*) AS lines, min(business_date) AS first_date, max(business_date) AS last_date
FROM lake WHERE store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) OR store_id IS NULL
GROUP BY store_id
