"""Jobs that prepare text for training language models.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and whatever
else it names), selects the columns it needs and returns the document's id with
its own columns, so extra input columns never clash with what it adds. A null
text counts as an empty one.
"""
