"""Operators that prepare training text: counts, filters, near-duplicate removal, tokenizing and packing."""

from ..shipping import ship_with_tasks

ship_with_tasks(__name__)
