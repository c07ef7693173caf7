-- canonical_order: rows the job of the same name returns, stated in DuckDB SQL.
SELECT CAST(year(business_date) AS INTEGER) AS year, CAST(month(business_date) AS INTEGER) AS month,
       store_id AS store, store_id, bill_no, line_no,
       CAST(row_number() OVER (PARTITION BY year(business_date), month(business_date), store_id
                               ORDER BY store_id NULLS LAST, business_date NULLS LAST,
                                        bill_no NULLS LAST, line_no NULLS LAST) AS INTEGER) AS position
FROM lake
