"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of a corpus folder. Operators read only the id and text columns they
are given, so other columns of any name pass by without effect.
"""
