"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. See `README.md` in this directory for usage.
"""

from skyloom.runtime import register_module_by_value

register_module_by_value(__name__)
