"""Transformations of price tables, independent of where the tables are stored."""
