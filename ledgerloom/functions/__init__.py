"""Column expressions shared by the jobs.

The helpers take and return Spark SQL strings. Strings are easy to compose and read, and reach the
JVM in a single call, whereas a tree of ``Column`` objects needs several calls per node.
"""
