"""Jobs: each module turns the input tables of one area into result tables.

Every job ``<name>_job(spark, tables_dir)`` reads ``<tables_dir>/<table>.parquet`` and
returns a DataFrame; the function ``<name>`` behind it takes DataFrames. Modules:
``shop``, ``listings``, ``dashboard``, ``price_studies``, ``experiment``, ``classify``.
"""
