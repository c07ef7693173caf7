-- read_master_table: rows the job of the same name returns, stated in DuckDB SQL.
SELECT 'stores' AS table_name, count(*) AS rows FROM stores
UNION ALL SELECT 'product_categories', count(*) FROM product_categories
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'price_revisions', count(*) FROM price_revisions
