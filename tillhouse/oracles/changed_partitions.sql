-- changed_partitions: rows the job of the same name returns, stated in DuckDB SQL.
, lake_a AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT u.*, row_number() OVER (PARTITION BY u.store_id, u.bill_no, u.line_no
                                       ORDER BY u.source_file, u.source_row) AS rn
        FROM union_rows u JOIN accepted a ON a.file_name = u.source_file
        WHERE a.modified_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    ) WHERE rn = 1
),
ca AS (SELECT year(business_date) AS y, month(business_date) AS m, store_id AS s,
              business_date, ts, bill_no, line_no, product_code, qty, unit_price, line_type, count(*) AS n
       FROM lake_a GROUP BY ALL),
cb AS (SELECT year(business_date) AS y, month(business_date) AS m, store_id AS s,
              business_date, ts, bill_no, line_no, product_code, qty, unit_price, line_type, count(*) AS n
       FROM lake GROUP BY ALL),
diff AS (
    SELECT DISTINCT coalesce(ca.y, cb.y) AS y, coalesce(ca.m, cb.m) AS m, coalesce(ca.s, cb.s) AS s
    FROM ca FULL OUTER JOIN cb
      ON ca.y = cb.y AND ca.m = cb.m AND ca.s = cb.s
     AND ca.business_date IS NOT DISTINCT FROM cb.business_date AND ca.ts IS NOT DISTINCT FROM cb.ts
     AND ca.bill_no IS NOT DISTINCT FROM cb.bill_no AND ca.line_no IS NOT DISTINCT FROM cb.line_no
     AND ca.product_code IS NOT DISTINCT FROM cb.product_code AND ca.qty IS NOT DISTINCT FROM cb.qty
     AND ca.unit_price IS NOT DISTINCT FROM cb.unit_price AND ca.line_type IS NOT DISTINCT FROM cb.line_type
    WHERE ca.n IS DISTINCT FROM cb.n
),
na AS (SELECT y, m, s, sum(n) AS rows FROM ca GROUP BY ALL),
nb AS (SELECT y, m, s, sum(n) AS rows FROM cb GROUP BY ALL)
SELECT CAST(d.y AS INTEGER) AS year, CAST(d.m AS INTEGER) AS month, d.s AS store,
       CAST(coalesce(na.rows, 0) AS BIGINT) AS rows_before, CAST(coalesce(nb.rows, 0) AS BIGINT) AS rows_after,
       CASE WHEN na.rows IS NULL THEN 'added' WHEN nb.rows IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM diff d LEFT JOIN na USING (y, m, s) LEFT JOIN nb USING (y, m, s)
