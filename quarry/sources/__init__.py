"""Readers for the input tables and writers for reports and result tables."""
