"""Operators that prepare text for training language models.

Each module holds one operator: a function from DataFrame to DataFrame with
its production parameters as defaults. :mod:`platewise.llm.queries` applies
them to the tables of a data folder.

Documents are tables with the columns ``doc_id, text, lang, source, n_chars``;
operators use only the columns they name and carry others where they say so.
"""
