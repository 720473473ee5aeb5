"""Preparing text corpora for language-model training: filtering, de-duplication, tokens.

Each module holds one operator and the job that applies it to a folder of
tables.  Nothing outside this package imports it.
"""
