-- category_monthly_revenue: rows the job of the same name returns, stated in DuckDB SQL.
SELECT strftime(l.business_date, '%Y-%m') AS month, c.category_name, CAST(round(sum(l.qty * l.unit_price), 2) AS DECIMAL(38,2)) AS revenue
FROM lake l JOIN products p ON l.product_code = p.product_code
      AND l.business_date >= p.valid_from AND l.business_date < p.valid_to JOIN product_categories c ON p.category_id = c.category_id
GROUP BY 1, 2
