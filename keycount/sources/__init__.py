"""Readers, writers and generators of the tables the counting jobs work on."""
