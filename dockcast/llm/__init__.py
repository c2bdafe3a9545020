"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- a null text is treated as an empty string, and a null ``doc_id`` is passed through like any other id;
- each text is processed in full by a single task, with memory usage proportional to its length;
- every row is a separate document, even if rows or ids are duplicated;
- an empty input produces an empty result with the usual schema;
- extra columns are ignored, and an output column replaces an input column of the same name.

Nothing else in the library imports this package.
"""
