WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS n
    FROM (SELECT DISTINCT invoice_no, stock_code FROM retail_lines WHERE quantity > 0 AND invoice_no IS NOT NULL AND stock_code IS NOT NULL)
)
SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS n_together, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT invoice_no) FROM baskets) / (a.n * b.n) AS lift
FROM baskets a JOIN baskets b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.n, b.n
HAVING count(*) >= 3
