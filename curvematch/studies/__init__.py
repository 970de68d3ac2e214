"""Operators on studies: long-format tables with any number of series, candidates and points."""
