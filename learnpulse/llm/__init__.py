"""Preparing text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``queries`` applies them to whole tables in a folder. Documents are rows with an
integer ``doc_id`` and a ``text``; operators read the columns they name, so
further columns, whatever they are called, do not disturb them.
"""
