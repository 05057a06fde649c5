"""Operators that turn raw documents and chats into training data for language models."""
