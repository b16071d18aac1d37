SELECT *, (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_quintile
FROM (
    SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
        count(DISTINCT invoice_no) AS n_invoices,
        ((SELECT max(invoice_date) FROM retail_lines)::DATE - max(invoice_date)::DATE)::INTEGER AS recency_days,
        round(coalesce(sum(amount), 0), 2) AS spend
    FROM purchases
    GROUP BY customer_id
)
