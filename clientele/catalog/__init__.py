"""Ready-to-run jobs over a data folder.

Each job takes a SparkSession and the folder holding the retailer's tables
(``purchase_lines``, ``shoppers``, ``articles``, ``segment_centers``, and
the order tables ``lineitem``, ``orders``, ``part``) and returns its result
as a DataFrame. Where plain SQL can state the same result, the SQL sits
beside the job as a constant; the tests run it in DuckDB over the same
tables and compare.
"""
