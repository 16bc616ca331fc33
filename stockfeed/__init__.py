"""stockfeed: turn captured car-dealer web responses into per-dealer listing feeds on Spark.

Captured JSON API responses and HTML pages are read as tables (or as a stream of landed
files), parsed once, mapped from six source layouts into one 30-column listing record,
joined to detail records and to dealer rows, and written as one CSV feed per dealer plus an
image manifest and a quarantine table. Every step is a ``DataFrame -> DataFrame`` function
built on Spark's own operators; Python runs inside tasks only to parse HTML markup.
"""

__all__ = ["schemas"]
