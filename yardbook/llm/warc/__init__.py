"""Write web pages to WARC archives and read them back."""
