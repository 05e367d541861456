"""End-to-end jobs over a data folder holding the payment-monitoring tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame
(nothing is collected except small aggregates and parameters).
"""
