"""Readers and writers: bank tables, blacklist files, message logs, delimited files and tables."""
