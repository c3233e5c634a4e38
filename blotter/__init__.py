"""blotter: Spark jobs over city incident reports, police stations, ZIP-code income,
census blocks and staff lists.

The package is organised by layer:

* ``blotter.sources``   readers and writers (Parquet, CSV, GeoJSON) and the table catalogue
* ``blotter.functions`` column expressions (day parts, report dates, money text, projections)
* ``blotter.operators`` reusable DataFrame operators (shares, rankings, joins, nearest site,
  de-duplication, k-means)
* ``blotter.plans``     the analytical jobs, each a composition of the layers above
* ``blotter.streaming`` Structured Streaming versions of the jobs that run on arriving files
"""

__version__ = "0.1.0"
