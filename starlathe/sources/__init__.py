"""Readers for typed tables, raw files, archives and relational databases."""
