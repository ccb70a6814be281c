"""Operators that turn a table of documents into training data for language models.

A document has an integer ``doc_id`` and a ``text``. All operators follow these conventions:

* Words are delimited by ASCII whitespace. Texts are never truncated.
* Rows with the same ID and text are duplicates of one document. Unless stated otherwise, each gets the same result.
* Null IDs are allowed and sort last.
* Extra columns may have any name. A result column replaces a pass-through column of the same name.
* Empty input produces an empty result with the usual schema.
"""
