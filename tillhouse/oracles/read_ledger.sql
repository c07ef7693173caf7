-- read_ledger: rows the job of the same name returns, stated in DuckDB SQL.
SELECT CAST(month AS VARCHAR) AS month,
       CAST(CAST(revenue_inr AS VARCHAR) AS DECIMAL(18,2)) AS finance_revenue
FROM finance_ledger
