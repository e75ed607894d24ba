"""Whole jobs, each a function of a session and the folder that holds the input tables.

A job that writes also takes ``output_dir``; without one it writes to a new folder in the shared working
folder. Beside each module, ``<module>_sql`` states the same results in plain DuckDB SQL for the tests.
"""
