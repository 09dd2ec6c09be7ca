"""Preparation of text corpora for training language models.

Operators on a table of documents (``doc_id, text, lang, source``): notices
and licences, token counts, near and exact duplicates, language, quality,
mixing of sources, token files and packing; and nearest neighbours over a
table of embeddings.  Each module holds one operator; ``queries`` applies
them to stored tables.
"""
