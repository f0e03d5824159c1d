"""Preparing text, chats and vectors as training data for language models.

Each module holds one operator on DataFrames; :mod:`icuspark.llm.jobs` runs
them over a folder of tables.
"""
