"""Corpus preparation for language-model training: extraction, deduplication, labelling and packing.

Every module holds one operator that takes DataFrames and parameters, and the named jobs of
``(spark, root)`` that apply it to the tables below ``root``.  Tasks import this package, so executors
need it on their Python path (``--py-files`` or an installed copy).
"""
