"""Operators that turn raw pages, documents and conversations into training data.

Each module contains one operator or shared helpers. ``queries`` applies the operators to a
directory of tables. Nothing else in the library depends on this package.
"""
