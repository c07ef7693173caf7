-- effective_price_join: rows the job of the same name returns, stated in DuckDB SQL.
SELECT l.store_id, l.bill_no, l.line_no, l.business_date, p.product_sk, r.effective_from, r.selling_price
FROM lake l JOIN products p ON l.product_code = p.product_code
      AND l.business_date >= p.valid_from AND l.business_date < p.valid_to
JOIN price_revisions r ON p.product_sk = r.product_sk AND l.business_date >= r.effective_from AND l.business_date < r.effective_to
