"""Operators for preparing text corpora for language-model training.

Each module holds one operator as functions on DataFrames, plus a job that
applies it to the ``documents`` or ``pages`` table of a folder.
"""
