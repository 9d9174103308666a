"""Utilities with no business logic: exact monetary arithmetic, dates, skew-aware joins and row numbering."""
