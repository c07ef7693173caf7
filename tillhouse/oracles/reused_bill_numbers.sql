-- reused_bill_numbers: rows the job of the same name returns, stated in DuckDB SQL.
SELECT store_id, bill_no, count(DISTINCT business_date) AS dates, min(business_date) AS first_date,
       max(business_date) AS last_date, count(*) AS lines
FROM union_rows GROUP BY store_id, bill_no HAVING count(DISTINCT business_date) > 1
