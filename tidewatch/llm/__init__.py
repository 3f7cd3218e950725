"""Training data preparation for language models: filtering, deduplication, mixing, search and tokenisation.

Document operators take a DataFrame with ``doc_id`` and ``text``. Nothing else in Tidewatch imports this package.
"""
