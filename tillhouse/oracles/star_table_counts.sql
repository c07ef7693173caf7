-- star_table_counts: rows the job of the same name returns, stated in DuckDB SQL.
, days AS (SELECT CAST(unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY)) AS DATE) AS date FROM lake)
SELECT 'dim_store' AS table_name, (SELECT count(*) FROM stores) AS rows
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM products)
UNION ALL SELECT 'dim_category', (SELECT count(*) FROM product_categories)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM days)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM lake)
