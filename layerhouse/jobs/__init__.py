"""Jobs over a folder of parquet tables: each takes ``(spark, data_dir)``.

A job reads the raw tables (``crm_cust_info`` ... ``erp_px_cat_g1v2``) or the
landed feed lines (``feed_lines``) from ``data_dir`` and returns a DataFrame.
Jobs that load a warehouse build a private one under the session's shared
folder, so that jobs never interfere with each other.  Where a job's result
can be stated in plain SQL, the SQL sits beside it as a constant named
``<JOB>_SQL``, written for DuckDB over the same tables.
"""
