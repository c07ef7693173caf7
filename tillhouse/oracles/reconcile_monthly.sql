-- reconcile_monthly: rows the job of the same name returns, stated in DuckDB SQL.
, finance AS (
    SELECT CAST(month AS VARCHAR) AS month, CAST(CAST(revenue_inr AS VARCHAR) AS DECIMAL(18,2)) AS finance_revenue
    FROM finance_ledger
),
monthly AS (SELECT strftime(business_date, '%Y-%m') AS month, CAST(round(sum(net), 2) AS DECIMAL(38,2)) AS calculated_revenue FROM signed GROUP BY 1),
recon AS (
    SELECT f.month, f.finance_revenue, m.calculated_revenue,
           CAST(m.calculated_revenue - f.finance_revenue AS DECIMAL(38,2)) AS difference,
           CASE WHEN abs(m.calculated_revenue - f.finance_revenue) < 0.01 THEN 'MATCH' ELSE 'MISMATCH' END AS status
    FROM finance f LEFT JOIN monthly m ON f.month = m.month
)
SELECT * FROM recon ORDER BY month
