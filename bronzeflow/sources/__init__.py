"""Readers for the landed inputs: landing tables, files on disk and HTTP pages."""
