"""Reusable building blocks: cleaning, ordered successors, sessions, baskets, graphs, sketches, models."""
