"""stockyard: company-fundamentals tables built and maintained with Spark.

The package turns landed exchange listings, company-search responses, crawled
company pages and proxy-source documents into a stock master, yearly fact
tables and proxy lists. Every job is a DataFrame-to-DataFrame transformation;
Python runs inside tasks only in the HTML reader (``operators.html``) and the
per-partition session numbering (``operators.sessions``).

Layout:

* ``sources``    explicit schemas, table readers and the snapshot store
* ``functions``  column expressions (cleaning, URLs, endpoint shapes, clocks)
* ``operators``  table-level operators (merges, statements, endpoints, ...)
* ``plans``      end-to-end jobs with the signature ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the landing jobs
"""

__all__ = ["session"]
