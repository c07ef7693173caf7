-- overlapping_version_lines: rows the job of the same name returns, stated in DuckDB SQL.
SELECT l.store_id, l.bill_no, l.line_no, l.business_date, l.product_code, count(*) AS versions
FROM lake l JOIN products p ON l.product_code = p.product_code
      AND l.business_date >= p.valid_from AND l.business_date < p.valid_to
GROUP BY ALL HAVING count(*) >= 2
