"""Readers and writers for source files, the Bronze, Silver and Gold layers, and scratch space."""
