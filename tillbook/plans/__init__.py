"""Named reports. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

A report reads its tables from ``data_dir``, passes them to an operator or job, and returns
monetary amounts as doubles. Reports that also write files take an ``output_dir``; if it is
omitted, they write to scratch space that exists for the lifetime of the application.

Where a result can be expressed exactly in SQL, a ``..._SQL`` constant next to the report holds a
DuckDB reference query over views named after the tables. The tests compare the two results.
"""
