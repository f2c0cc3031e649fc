"""Data sources: export tables, landed workbooks and phone system responses."""
