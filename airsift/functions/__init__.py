"""Column expressions: calendar parts, severity bands, rounding, JSON values and paths.

All of them build Catalyst expressions, so they run inside whole-stage codegen with no
Python in the executors.
"""
