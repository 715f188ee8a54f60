"""Operators that clean, measure and encode text corpora for language-model training.

Each module holds one operator on a documents table; ``queries`` applies them to the tables of a
data folder. Nothing outside this subpackage imports it.
"""
