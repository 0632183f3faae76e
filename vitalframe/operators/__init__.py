"""Relational building blocks that are generic over keys and columns."""
