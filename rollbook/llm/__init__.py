"""Operators that turn crawled text into training data for language models.

Nothing else in Rollbook imports this subpackage. Its ``README.md`` lists the operators.
"""
