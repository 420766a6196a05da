"""The catalogue's jobs and reports, one package per subject.

In each package, ``queries`` holds functions of a session and an input folder that run one job or
report from start to end and return its result. The ``.sql`` files beside them state the same
results independently, in DuckDB's SQL, for the tests to compare with.
"""
