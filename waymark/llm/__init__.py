"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Its operators share these conventions:

* Document tables have an integer ``doc_id`` and a ``text`` column. Null text is treated as empty.
* A *word* is a run of characters other than space and ASCII control characters 9 to 13.
* Operators that add columns overwrite existing columns of the same name and preserve all others.
* Reused intermediate results are written to the session's shared checkpoint directory, so losing
  an executor only requires retrying its running tasks.
"""
