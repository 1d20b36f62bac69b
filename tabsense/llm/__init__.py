"""Preparation of training data for language models: chat formats, language, near copies, search, packing, mixing."""
