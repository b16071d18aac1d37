SELECT * RENAME (amount AS sales_amount) FROM priced_lines
