"""End-to-end jobs built from sources, functions and operators.

Each job has a DataFrame -> DataFrame form and a ``*_from_tables(spark, tables_dir)``
form that reads the feed tables of a folder.
"""
