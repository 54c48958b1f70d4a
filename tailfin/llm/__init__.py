"""Prepare text for language model training: extract, filter, deduplicate, score, mix and pack.

Operators take a DataFrame of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``, ``html``). They select
only the columns they need, so extra input columns never collide with their internal column names.
Most scan their input more than once, so write out or checkpoint a DataFrame that is expensive to compute.
"""
