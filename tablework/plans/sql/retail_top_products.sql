WITH sales AS (
    SELECT *, year(invoice_date)::INTEGER AS sales_year,
        count(description) OVER (PARTITION BY year(invoice_date), stock_code, description) AS n_described
    FROM priced_lines
    WHERE amount IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
)
SELECT sales_year,
    row_number() OVER (PARTITION BY sales_year ORDER BY round(sum(amount), 2) DESC, stock_code)::INTEGER AS product_rank,
    stock_code, first(description ORDER BY n_described DESC, description) AS description,
    sum(quantity)::BIGINT AS net_quantity, round(sum(amount), 2) AS net_amount
FROM sales
GROUP BY sales_year, stock_code
QUALIFY product_rank <= 10
