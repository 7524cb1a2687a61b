"""Column expressions: trimming, lenient and strict integers, expiry dates, keys and report text.

Every function here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it stays inside whole-stage code generation.
"""
