-- lake_row_count: rows the job of the same name returns, stated in DuckDB SQL.
SELECT count(*) AS rows FROM lake
