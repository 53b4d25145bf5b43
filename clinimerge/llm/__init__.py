"""Corpus preparation for language-model training: one module per operator.

Each module holds an operator over any table with an id and a text column, and a job
``(spark, folder) -> DataFrame`` that applies it to the folder's ``documents`` table.
"""
