"""Preparation of language-model training data: sharding, filtering, deduplication, mixing and packing.

Each module holds one operation with its own interface, and a small function of
(spark, tables_dir) that applies it to the tables of a folder.
"""
