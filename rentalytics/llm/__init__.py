"""Preparing text collections for language-model training.

Every operator takes and returns DataFrames. The functions that take
``(spark, tables_dir)`` apply an operator to a whole table of the folder.
"""
