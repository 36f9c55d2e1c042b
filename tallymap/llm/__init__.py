"""Operators that turn a raw text corpus into training data for language models."""

from tallymap.session import register_module_by_value

register_module_by_value(__name__)
