"""Preparation of text corpora for language-model training: tokenising, de-duplication, license
and toxicity scans, quality scores, source mixing, chat formatting and vector search.

Each module holds one operator with its own general interface; ``queries`` applies the operators
to whole tables and reduces their outputs to short, comparable columns.
"""
