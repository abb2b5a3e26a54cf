"""Operators that prepare text corpora for language-model training.

Every module holds one operator and the job that applies it to a table
folder.  Operators take a DataFrame and column names; jobs take
``(spark, table_root)``.
"""
