"""Operators that turn crawled pages and documents into training data for language models.

They expect the columns ``doc_id`` and ``text`` for documents, ``page_id``, ``url`` and ``html`` for pages, and
``vec_id`` and ``vector`` for embeddings. The package is optional: nothing else in the library imports it.
"""
