"""Preparation of text, chat, page and vector data for language-model training."""
