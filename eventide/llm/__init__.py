"""Operators that prepare text, chat and vector data for training language models."""
