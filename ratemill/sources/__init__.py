"""Readers and writers: input tables, XML sheets, file archives, databases and the warehouse."""
