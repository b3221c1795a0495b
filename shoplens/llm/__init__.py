"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``): fingerprints, a quality
classifier, exact, near and passage deduplication, token counts, source
mixing, tokenisation and secret scans. ``queries`` applies each of them to the
tables of a folder. Nothing else in the library depends on this subpackage.
"""
