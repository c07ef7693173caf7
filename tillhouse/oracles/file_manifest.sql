-- file_manifest: rows the job of the same name returns, stated in DuckDB SQL.
SELECT file_name, format, size_bytes, modified_at FROM manifest
