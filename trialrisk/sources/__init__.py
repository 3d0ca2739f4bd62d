"""Readers and writers for the tables the package uses."""
