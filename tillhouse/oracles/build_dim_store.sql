-- build_dim_store: rows the job of the same name returns, stated in DuckDB SQL.
SELECT store_id, store_name, city, opened_on FROM stores
