"""Preparing text corpora for language-model training.

Each module holds one operator; ``queries`` applies the operators to the tables
``documents``, ``labels``, ``benchmark`` and ``conversations`` of a folder.
"""
