"""Readers for the raw tables and text files, workbook decoding and sinks."""
