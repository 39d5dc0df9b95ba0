"""Text operations for preparing language-model training data.

Each module holds one operation over a ``documents`` table (doc_id, text, lang, source, n_chars) or a
``pages`` table (page_id, url, html); ``queries`` applies them to whole tables. Nothing else in the
library imports this subpackage.
"""
