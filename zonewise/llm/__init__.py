"""Operators that turn raw text into training data: extraction, filtering, deduplication, mixing and packing."""
