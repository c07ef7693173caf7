-- resend_file_diff: rows the job of the same name returns, stated in DuckDB SQL.
, files AS (SELECT DISTINCT source_file FROM union_rows),
pairs AS (
    SELECT r.source_file AS resend_file,
           regexp_replace(regexp_replace(r.source_file, '[.][^.]*$', ''), '_V2$', '')
             || regexp_extract(r.source_file, '([.][^.]*)$', 1) AS original_file
    FROM files r
    WHERE ends_with(regexp_replace(r.source_file, '[.][^.]*$', ''), '_V2')
),
valid_pairs AS (SELECT p.* FROM pairs p JOIN files f ON f.source_file = p.original_file),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, store_id, bill_no, line_no ORDER BY source_row) AS rn
        FROM union_rows
    ) WHERE rn = 1
),
r AS (SELECT p.resend_file, p.original_file, f.* FROM valid_pairs p JOIN firsts f ON f.source_file = p.resend_file),
o AS (SELECT p.resend_file, p.original_file, f.* FROM valid_pairs p JOIN firsts f ON f.source_file = p.original_file),
matched AS (
    SELECT coalesce(r.resend_file, o.resend_file) AS resend_file,
           coalesce(r.original_file, o.original_file) AS original_file,
           r.source_file IS NOT NULL AS in_r, o.source_file IS NOT NULL AS in_o,
           (r.business_date IS NOT DISTINCT FROM o.business_date AND r.ts IS NOT DISTINCT FROM o.ts
            AND r.product_code IS NOT DISTINCT FROM o.product_code AND r.qty IS NOT DISTINCT FROM o.qty
            AND r.unit_price IS NOT DISTINCT FROM o.unit_price AND r.line_type IS NOT DISTINCT FROM o.line_type) AS eq
    FROM r FULL OUTER JOIN o
      ON r.resend_file = o.resend_file AND r.store_id IS NOT DISTINCT FROM o.store_id
     AND r.bill_no IS NOT DISTINCT FROM o.bill_no AND r.line_no IS NOT DISTINCT FROM o.line_no
)
SELECT resend_file, original_file,
       count(*) FILTER (WHERE in_r AND in_o AND eq) AS same,
       count(*) FILTER (WHERE in_r AND in_o AND NOT eq) AS changed,
       count(*) FILTER (WHERE in_r AND NOT in_o) AS added,
       count(*) FILTER (WHERE in_o AND NOT in_r) AS missing
FROM matched GROUP BY resend_file, original_file
