"""Vectorization of numeric, categorical and text features. Each step is fitted once and can then encode new rows."""
