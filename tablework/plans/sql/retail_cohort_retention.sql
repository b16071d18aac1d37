WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(invoice_date))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', min(invoice_date))) AS cohort_size
    FROM purchases
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, invoice_date::DATE)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM purchases JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
