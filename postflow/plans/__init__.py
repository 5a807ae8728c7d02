"""Jobs: each reads named tables from a folder and returns a DataFrame.

``*_from`` functions hold the logic over DataFrames; the job functions taking
``(spark, root)`` only read the tables they need from ``root``.
"""
