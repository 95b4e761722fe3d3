"""The jobs, one package per subject.

In each package, ``queries`` runs the jobs over a folder of source tables, and ``sql`` states their results
a second time in plain DuckDB SQL, against which they are tested.
"""
