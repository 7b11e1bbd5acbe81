"""Readers for the input tables and for XLSX workbooks."""
