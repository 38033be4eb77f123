"""Readers for source tables and boundary archives, and storage for job output."""
