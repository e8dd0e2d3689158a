"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text``
column (more columns are allowed) and states in its docstring what it does
with NULLs, empty texts and repeated rows.  ``flockstar.llm.jobs`` has one
ready-made job per operator.
"""
