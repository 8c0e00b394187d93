"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this subpackage. Each module contains one operator or shared
utilities, and :mod:`earshot.llm.queries` applies the operators to a folder of tables.
"""
