"""Operators that prepare text for language-model training.

Each module holds one operator with a general DataFrame interface; ``queries``
applies them to the tables of a data folder and derives digest columns.
"""
