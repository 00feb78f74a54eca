"""Operators that prepare text and vectors for training language models:
deduplication, filtering, tokenising, packing, search and formatting.

Every operator takes and returns DataFrames.  ``reelframe.llm.queries`` holds
one function per operator that applies it to a folder of tables.
"""
