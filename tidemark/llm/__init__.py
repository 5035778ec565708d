"""Operators that turn raw text, pages, conversations and vectors into training data."""
