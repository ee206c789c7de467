"""Operators for preparing text, web pages and vectors as language-model training data.

Each module holds one operator and the job that applies it to a folder of
tables.  Nothing else in the library depends on this subpackage.
"""

from ingestwatch.functions.shipping import ship_by_value

ship_by_value(__name__)
