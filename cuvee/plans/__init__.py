"""Whole queries and jobs.  Each query is a function of ``(spark, data_dir)``
that reads the named tables from ``data_dir`` and returns a DataFrame;
parameters default to the standard scenario and can be overridden."""
