"""Column expressions for feed values, dates, monetary amounts and CSV text.

Each function takes a column name or SQL expression string and returns a ``Column`` that uses only
Spark's built-in functions. Functions ending in ``_sql`` return a SQL string instead.
"""
