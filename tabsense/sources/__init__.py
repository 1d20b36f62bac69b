"""Readers for the engine's inputs and writers for its outputs."""
