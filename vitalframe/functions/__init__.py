"""Column-level rules: text cleanup, calendar arithmetic and the clinical classifiers.

Every function maps ``Column`` arguments to a ``Column`` so it composes inside a
single ``select`` and stays inside whole-stage code generation.
"""
