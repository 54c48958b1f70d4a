"""Segment airlines by size, diversity and modernity, and classify new airlines."""
