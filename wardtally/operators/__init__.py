"""Reusable DataFrame operators the reports are made of."""
