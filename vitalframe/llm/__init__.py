"""Preparing text corpora for language-model training.

Most operators are built in two steps: one function gathers what is needed from
the corpus or from labelled rows, and returns a function from a text column to a
result column.  The result can be selected, filtered on or stored under any
name, so extra columns of the input never clash with it.
"""
