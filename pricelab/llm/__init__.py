"""Operators for preparing language-model training data from document tables.

Each module holds one operator with its own docstring; ``queries`` applies them
to whole tables.  Texts are never cut, sampled or capped.  Nothing else in the
library imports this package.
"""
