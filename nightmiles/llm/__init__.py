"""Operators that turn raw text, web pages and conversations into training data.

Each module contains one operator or shared helpers. ``queries`` applies the operators to the
tables in a data folder. The rest of the library does not depend on this package.
"""
