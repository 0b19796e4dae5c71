"""Corpus operators for preparing text and embedding tables at scale.

Each module holds one operator with a general interface; ``queries`` applies
them to whole tables stored as Parquet under one folder.  Nothing outside this
subpackage imports it.
"""
