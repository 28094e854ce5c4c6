"""Preparing text for training language models: filtering, deduplication, scoring, tokenising.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies them to the tables of
a folder.  Nothing outside this subpackage imports it.
"""
