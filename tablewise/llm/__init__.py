"""Preparing text for language-model training: formatting, deduplication,
filtering, privacy, packing, archiving and vector search.

Each module is one operator from DataFrame to DataFrame, followed by the query
of ``(spark, data_dir)`` that applies it to a whole stored table.
"""
