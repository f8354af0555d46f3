"""Column expressions shared by the routes: text, JSON, CSV, money and time.

Every helper returns a ``pyspark.sql.Column`` built from built-in functions,
so the work stays inside the JVM (and, outside higher-order lambdas, inside
whole-stage code generation).  None of them collects data or calls Python
per row.
"""
