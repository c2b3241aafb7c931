"""Column expressions. Nothing here triggers a Spark job or runs Python per row.

Functions with an ``_sql`` suffix return SQL strings. They are applied to dozens of columns at a time,
and a SQL string takes one JVM call where the equivalent tree of ``Column`` objects would take hundreds.
"""
