"""Operators that turn raw documents, pages and chats into training data."""
