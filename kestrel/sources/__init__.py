"""Readers and writers: table files, lines and stop-word lists, CSV deliveries,
whole binary files and ZIP archives, and catalog tables."""
