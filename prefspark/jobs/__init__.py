"""Ready-made jobs over a folder of Parquet tables.

Every job takes ``(spark, tables)``, where ``tables`` is a folder holding
``<table>.parquet`` for each input, and returns a DataFrame. Jobs that write
files put them under :func:`prefspark.session.output_root`.
"""
