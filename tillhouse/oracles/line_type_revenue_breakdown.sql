-- line_type_revenue_breakdown: rows the job of the same name returns, stated in DuckDB SQL.
SELECT strftime(business_date, '%Y-%m') AS month, upper(line_type) AS line_type_group, count(*) AS lines,
       CAST(round(sum(billed), 2) AS DECIMAL(38,2)) AS billed, CAST(round(sum(net), 2) AS DECIMAL(38,2)) AS net
FROM signed GROUP BY 1, 2
