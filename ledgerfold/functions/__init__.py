"""Column expressions shared by the jobs: calendar steps, JSON paths, names, codes.

Everything here returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation; nothing runs row by row in Python.
"""
