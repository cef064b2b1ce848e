"""Readers for landing data: declared-schema files, landed tables, extracts, paged APIs."""
