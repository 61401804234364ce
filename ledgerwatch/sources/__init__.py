"""Readers for feed tables, delivered files and external databases."""
