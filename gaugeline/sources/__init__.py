"""Data sources and sinks: tables, topics, text files and the archive."""
