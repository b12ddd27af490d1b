"""Whole jobs and table-level reports.

Every report function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame. Jobs that write files write below
the session's shared checkpoint folder (see ``basketlab.workspace``).
"""
