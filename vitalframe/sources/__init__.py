"""Readers and writers at the edges: source tables, the versioned raw layer, file exports."""
