"""Readers and writers for input tables, landing files, saved web pages and warehouse tables."""
