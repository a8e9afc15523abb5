"""Readers and writers: input tables, plain text files and file trees."""
