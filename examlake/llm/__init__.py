"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames of texts, with its own general
interface; :mod:`examlake.llm.jobs` applies them to the stored tables.
Nothing else in the library depends on this subpackage.
"""
