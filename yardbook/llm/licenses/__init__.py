"""Licence notice detection for documents."""
