-- revenue_at_historical_price: rows the job of the same name returns, stated in DuckDB SQL.
, periods AS (SELECT * FROM (VALUES (DATE '2024-03-01', DATE '2024-04-01'), (DATE '2024-11-01', DATE '2024-12-01')) t(period_start, period_end))
SELECT pe.period_start, pe.period_end,
       (SELECT CAST(round(sum(l.qty * r.selling_price), 2) AS DECIMAL(38,2))
        FROM lake l
        JOIN products p ON l.product_code = p.product_code AND l.business_date >= p.valid_from AND l.business_date < p.valid_to
        JOIN price_revisions r ON p.product_sk = r.product_sk AND l.business_date >= r.effective_from AND l.business_date < r.effective_to
        WHERE l.business_date >= pe.period_start AND l.business_date < pe.period_end) AS revenue_at_historical_price
FROM periods pe
