-- unpriced_lines: rows the job of the same name returns, stated in DuckDB SQL.
SELECT DISTINCT l.store_id, l.bill_no, l.line_no, l.business_date, l.product_code
FROM lake l JOIN products p ON l.product_code = p.product_code
      AND l.business_date >= p.valid_from AND l.business_date < p.valid_to
WHERE NOT EXISTS (
    SELECT 1 FROM products p2 JOIN price_revisions r ON p2.product_sk = r.product_sk
    WHERE p2.product_code = l.product_code AND l.business_date >= p2.valid_from AND l.business_date < p2.valid_to
      AND l.business_date >= r.effective_from AND l.business_date < r.effective_to)
