SELECT date_trunc('month', invoice_date)::DATE AS month_start, country, count(*) AS n_lines,
    count(DISTINCT invoice_no) AS n_invoices, count(DISTINCT customer_id) AS n_customers,
    coalesce(sum(amount) FILTER (amount > 0), 0) AS positive_amount, coalesce(sum(amount) FILTER (amount < 0), 0) AS negative_amount
FROM priced_lines
GROUP BY 1, 2
