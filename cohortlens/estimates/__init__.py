"""Sketches and sampling for approximate results in bounded memory."""
