"""Cleaning rules that transform raw export rows into warehouse table rows."""
