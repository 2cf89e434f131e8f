"""Reusable DataFrame transformations.

Column names are passed as parameters. ``keys`` lists the columns that identify a series or group; without keys the
whole DataFrame is treated as one group.
"""
