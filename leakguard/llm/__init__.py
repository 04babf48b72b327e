"""Operators that turn raw text, conversation and vector tables into training data.

Each module is one operator with a general interface; ``jobs`` applies them to
the tables of a folder. Nothing outside this package imports it.
"""
