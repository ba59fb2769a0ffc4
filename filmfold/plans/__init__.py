"""Predefined queries over a folder of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables also take
an ``output`` folder, which defaults to a new folder under the cluster's shared checkpoint folder.
"""
