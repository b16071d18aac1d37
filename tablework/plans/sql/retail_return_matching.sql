SELECT r.invoice_no, r.stock_code, r.customer_id, r.quantity, r.invoice_date, s.invoice_no AS sale_invoice_no,
    s.invoice_date AS sale_date, (r.invoice_date::DATE - s.invoice_date::DATE)::INTEGER AS days_to_return
FROM (SELECT *, row_number() OVER () AS line FROM retail_lines WHERE quantity < 0) r
LEFT JOIN retail_lines s
    ON s.quantity > 0 AND s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.invoice_date <= r.invoice_date
QUALIFY row_number() OVER (PARTITION BY line ORDER BY s.invoice_date DESC, s.invoice_no DESC NULLS LAST) = 1
