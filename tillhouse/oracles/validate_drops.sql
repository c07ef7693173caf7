-- validate_drops: rows the job of the same name returns, stated in DuckDB SQL.
SELECT file_name, reason FROM checks WHERE reason IS NOT NULL
