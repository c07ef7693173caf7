-- revenue_three_ways_monthly: rows the job of the same name returns, stated in DuckDB SQL.
, listed AS (
    SELECT strftime(l.business_date, '%Y-%m') AS month, CAST(round(sum(l.qty * r.selling_price), 2) AS DECIMAL(38,2)) AS list_revenue
    FROM lake l JOIN products p ON l.product_code = p.product_code
      AND l.business_date >= p.valid_from AND l.business_date < p.valid_to
    JOIN price_revisions r ON p.product_sk = r.product_sk AND l.business_date >= r.effective_from AND l.business_date < r.effective_to
    GROUP BY 1
)
SELECT b.month, b.billed_revenue, listed.list_revenue, b.net_revenue
FROM (SELECT strftime(business_date, '%Y-%m') AS month, CAST(round(sum(billed), 2) AS DECIMAL(38,2)) AS billed_revenue,
             CAST(round(sum(net), 2) AS DECIMAL(38,2)) AS net_revenue FROM signed GROUP BY 1) b
LEFT JOIN listed USING (month)
