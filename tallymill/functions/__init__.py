"""Column expressions that run entirely in the JVM and never raise on malformed text.

The parsers take a column name rather than an expression because they reference their input
several times, which would duplicate the expression at each reference.
"""
