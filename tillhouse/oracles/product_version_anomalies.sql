-- product_version_anomalies: rows the job of the same name returns, stated in DuckDB SQL.
, seq AS (
    SELECT product_code, product_sk, valid_to,
           lead(product_sk) OVER w AS next_sk, lead(valid_from) OVER w AS next_from
    FROM products WINDOW w AS (PARTITION BY product_code ORDER BY valid_from NULLS LAST, product_sk)
)
SELECT product_code, product_sk, CAST(NULL AS BIGINT) AS next_product_sk, 'null_end' AS kind, CAST(NULL AS INTEGER) AS days
FROM seq WHERE valid_to IS NULL
UNION ALL
SELECT product_code, product_sk, next_sk, CASE WHEN valid_to < next_from THEN 'gap' ELSE 'overlap' END,
       CAST(abs(date_diff('day', valid_to, next_from)) AS INTEGER)
FROM seq WHERE next_sk IS NOT NULL AND valid_to IS NOT NULL AND next_from IS NOT NULL AND valid_to <> next_from
