"""Operators that turn web pages and documents into training data for language models.

Nothing else in opslake imports this package.
"""

from opslake.session import register_pickle_by_value

register_pickle_by_value(__name__)
