"""End-to-end jobs.  Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the source tables as ``<name>.parquet``.
Jobs that also write results put them below the shared work folder (see
:mod:`reviewlens.session`) and return what they wrote.
"""
