"""Transformations from DataFrames to DataFrames. They take no paths.

Most are lazy. Those that iterate, or read an intermediate result twice, run jobs when they are
called and keep that result in the shared folder; see `sources.scratch`.
"""
