"""Batch analytics for financial statements, price series and portfolios across companies and baskets."""
