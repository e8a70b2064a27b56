"""Column expressions: cell rules, period parsing, rounding, growth, shares and display text.

All of them build JVM-side expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""
