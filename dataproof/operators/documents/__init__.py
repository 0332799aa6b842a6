"""Enrich documents with descriptions, previews, topics and summaries.

The input is a file listing with `path`, `content` (for text files) and `page_texts` (for PDFs).
"""
