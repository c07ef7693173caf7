-- store_daily_revenue: rows the job of the same name returns, stated in DuckDB SQL.
SELECT store_id, business_date, count(*) AS lines, count(DISTINCT bill_no) AS bills,
       CAST(round(sum(billed), 2) AS DECIMAL(38,2)) AS billed_revenue, CAST(round(sum(net), 2) AS DECIMAL(38,2)) AS net_revenue
FROM signed GROUP BY store_id, business_date
