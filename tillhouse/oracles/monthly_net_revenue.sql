-- monthly_net_revenue: rows the job of the same name returns, stated in DuckDB SQL.
SELECT strftime(business_date, '%Y-%m') AS month, CAST(round(sum(net), 2) AS DECIMAL(38,2)) AS calculated_revenue FROM signed GROUP BY 1
