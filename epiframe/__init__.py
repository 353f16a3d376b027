"""epiframe: Spark jobs for cumulative counts reported by place and day.

The library reads daily report rows in two header layouts, cleans them into one
canonical observation table, rolls them up by place and day, ranks and aligns
the series, and joins county series to populations scraped from HTML tables and
to outlines read from GeoJSON documents.  Every step is a DataFrame
transformation, so the work is planned by Catalyst and runs on the executors.

Sub-packages:

* ``functions`` -- Column expressions (text cleaning, number parsing, name rules,
  rates, projections).
* ``sources``   -- readers for the report tables, CSV day files, GeoJSON
  documents and HTML population pages, and the CSV sink.
* ``operators`` -- reusable DataFrame -> DataFrame steps (sums, windows, top-k,
  joins, reshaping, series repair, chart tables).
* ``plans``     -- end-to-end jobs; each takes ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of the ingest and rollups.
"""

__version__ = "0.1.0"
