"""The jobs on the housing data. Each takes a session and the folder of the input tables.

A job that stores something also takes the ``root`` of a lake. Without one it works in a new lake
under the cluster's shared scratch folder; with one, it carries on from what that lake holds. The
``*_sql`` modules state the same results in DuckDB's SQL, for the tests to compare with.
"""
