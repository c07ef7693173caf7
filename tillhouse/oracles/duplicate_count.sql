-- duplicate_count: rows the job of the same name returns, stated in DuckDB SQL.
SELECT count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT store_id, bill_no, line_no FROM union_rows)) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT store_id, bill_no, line_no FROM union_rows)) AS duplicates
FROM union_rows
