"""Readers and writers for tables, directories, databases, topics and sockets."""
