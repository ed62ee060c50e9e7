"""Built-in reports over the standard tables.

Each report is a function that takes a SparkSession and the folder containing the tables. Reports expressible in
SQL have an equivalent DuckDB query in a corresponding `_SQL` constant, and the tests compare the two results.
"""
