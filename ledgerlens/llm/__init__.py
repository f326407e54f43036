"""Operators for preparing language-model training data.

Each module holds one operator with its own interface; ``jobs`` applies them
to whole tables of a data folder. Texts are read as Arrow columns inside Spark
tasks; grouping, joining and counting are DataFrame operations.
"""
