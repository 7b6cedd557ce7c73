"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. All operators follow these
conventions:

* Null text is treated as an empty string, and text is never truncated.
* Other columns are ignored, whatever their names. Reports drop them; filters preserve them.
* Duplicate rows are processed like any other row, and each gets its own result.
* When ties are broken by the smallest ``doc_id``, nulls sort last.
* An empty corpus produces an empty result.
"""
