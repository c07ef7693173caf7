-- unmatched_product_lines: rows the job of the same name returns, stated in DuckDB SQL.
SELECT l.store_id, l.bill_no, l.line_no, l.business_date, l.product_code,
       CASE WHEN l.product_code IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_code = l.product_code)
            THEN 'unknown_code' ELSE 'no_version_on_date' END AS reason
FROM lake l
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_code = l.product_code
                  AND l.business_date >= p.valid_from AND l.business_date < p.valid_to)
