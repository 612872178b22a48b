"""Web archives packaged as ZIP files (WACZ): WARC files stored uncompressed alongside an index of their records."""
