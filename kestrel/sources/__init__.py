"""Readers and parsers that turn raw tables or files into typed rows."""
