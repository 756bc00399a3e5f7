"""Job definitions, grouped by subject area.

Each module contains DataFrame transformations and the ``@job`` entry points that run them on a data
directory. A ``.sql`` file next to a module implements the same logic in plain DuckDB SQL, and the
tests compare the two results.
"""
