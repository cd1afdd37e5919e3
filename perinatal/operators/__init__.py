"""Reusable anchor-relative DataFrame operators."""
