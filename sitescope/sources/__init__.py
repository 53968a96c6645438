"""Readers for the stored input tables and for raw URL-list and report files."""
