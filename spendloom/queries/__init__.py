"""Predefined queries over a folder of input tables, with one package per subject area.

Each query takes a SparkSession, the input folder and optional settings. It runs its job end to end from the
raw tables, writing any tables it needs to a new warehouse in the shared scratch directory. If a query can be
expressed in plain SQL, its package includes a reference implementation, ``<query>.sql``, for the tests.
"""
