"""DataFrame-to-DataFrame steps for access logs, song logs, text, counters and quality."""
