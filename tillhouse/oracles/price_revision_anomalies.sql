-- price_revision_anomalies: rows the job of the same name returns, stated in DuckDB SQL.
, rev AS (SELECT product_sk, selling_price, effective_from, effective_to, count(*) AS copies FROM price_revisions GROUP BY ALL),
seq AS (
    SELECT product_sk, effective_from, effective_to,
           lead(effective_from) OVER w AS next_from, lead(1) OVER w AS has_next
    FROM rev WINDOW w AS (PARTITION BY product_sk ORDER BY effective_from NULLS LAST, effective_to NULLS LAST, selling_price NULLS LAST)
)
SELECT product_sk, effective_from, 'duplicate' AS kind, CAST(NULL AS INTEGER) AS days FROM rev WHERE copies >= 2
UNION ALL
SELECT product_sk, effective_from, 'null_end', CAST(NULL AS INTEGER) FROM seq WHERE effective_to IS NULL
UNION ALL
SELECT product_sk, effective_from, CASE WHEN effective_to < next_from THEN 'gap' ELSE 'overlap' END,
       CAST(abs(date_diff('day', effective_to, next_from)) AS INTEGER)
FROM seq WHERE has_next IS NOT NULL AND effective_to IS NOT NULL AND next_from IS NOT NULL AND effective_to <> next_from
