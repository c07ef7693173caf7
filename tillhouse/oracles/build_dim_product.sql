-- build_dim_product: rows the job of the same name returns, stated in DuckDB SQL.
SELECT product_sk, product_code, product_name, category_id, valid_from, valid_to FROM products
