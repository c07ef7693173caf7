-- normalize_timestamps: rows the job of the same name returns, stated in DuckDB SQL.
SELECT source_file, source_row, raw_ts, ts FROM union_rows
