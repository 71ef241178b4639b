"""Operators that prepare text, embedding and chat tables for training language models."""
