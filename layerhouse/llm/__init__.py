"""Preparation of language-model training data: scoring, deduplication, extraction and token output.

Every operator is a DataFrame transformation over documents, pages or
vectors.  Work that needs per-row code runs in Arrow batches inside tasks;
Spark does all partitioning, joining and grouping.  ``jobs`` holds one ready
``(spark, data_dir) -> DataFrame`` job for each operator.
"""
