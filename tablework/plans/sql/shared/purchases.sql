-- The dated lines on which a known customer bought something.
SELECT * FROM priced_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0
