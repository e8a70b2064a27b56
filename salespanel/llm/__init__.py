"""Preparing text corpora for training language models.

Every operator takes a DataFrame of documents (``doc_id`` and ``text``) and
reads only the columns it names, so further columns, whatever they are called,
do no harm. A null text is an empty one unless an operator says otherwise.
"""
