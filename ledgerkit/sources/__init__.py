"""Readers and writers: feed tables, CSV files, raw uploaded lines, stores."""
