"""Preparing text corpora for language-model training.

Each module is one operator on Spark DataFrames; :mod:`feedlake.llm.jobs`
applies them to a folder of corpus tables.
"""
