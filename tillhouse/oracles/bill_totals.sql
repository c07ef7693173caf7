-- bill_totals: rows the job of the same name returns, stated in DuckDB SQL.
SELECT store_id, bill_no, min(business_date) AS first_date, count(*) AS lines,
       CAST(round(sum(billed), 2) AS DECIMAL(38,2)) AS billed_amount, CAST(round(sum(net), 2) AS DECIMAL(38,2)) AS net_amount
FROM signed GROUP BY store_id, bill_no
