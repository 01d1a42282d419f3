"""Corpus preparation for language model training: filtering, deduplication, token counting, packing and sharding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Intermediate tables are
written to ``spark.checkpoint.dir``, so losing an executor only requires rerunning its in-flight tasks.
"""
