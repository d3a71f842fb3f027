"""Column expressions that use Spark built-in functions and never raise on malformed strings.

The helpers take column names and build SQL strings, which Spark parses in one call. Building the
same expression from ``Column`` operators costs several JVM round trips per operator.
"""
