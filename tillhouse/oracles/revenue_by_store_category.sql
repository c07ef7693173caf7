-- revenue_by_store_category: rows the job of the same name returns, stated in DuckDB SQL.
SELECT s.store_id, s.store_name, c.category_name, CAST(round(sum(l.qty * l.unit_price), 2) AS DECIMAL(38,2)) AS revenue
FROM lake l
JOIN stores s ON l.store_id = s.store_id
JOIN products p ON l.product_code = p.product_code AND l.business_date >= p.valid_from AND l.business_date < p.valid_to
JOIN product_categories c ON p.category_id = c.category_id
WHERE l.business_date >= DATE '2024-10-01' AND l.business_date < DATE '2024-11-01'
GROUP BY s.store_id, s.store_name, c.category_name
ORDER BY s.store_id, c.category_name
