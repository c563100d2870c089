"""Reusable DataFrame -> DataFrame operators over usable snapshot rows."""
