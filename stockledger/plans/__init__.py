"""Runnable queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding one Parquet data set per input table
(``warehouses.parquet``, ``stock_movements.parquet``, ...).  Jobs that write
outputs put them under :func:`stockledger.session.output_dir`.
"""
