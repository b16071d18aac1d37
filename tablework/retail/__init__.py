"""Retail invoice lines: one row per product on an invoice, with negative quantities for returns."""
