-- build_dim_category: rows the job of the same name returns, stated in DuckDB SQL.
SELECT category_id, category_name FROM product_categories
