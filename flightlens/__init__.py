"""flightlens: airline on-time analytics as Spark DataFrame jobs.

The package turns raw on-time lines and typed flight legs into traffic
rankings, punctuality boards, stopover-trip searches, data-quality reports
and keyed result tables.  Every operator is a plain ``DataFrame -> DataFrame``
function so it composes with ``DataFrame.transform`` and lets Catalyst plan
the whole chain.

Layout:

* ``functions``  - column expressions (field cleaning, number and date parsing,
  departure hour, trip keys).
* ``sources``    - readers and writers: typed tables, raw text lines,
  tab-separated reports and keyed snapshot tables.
* ``operators``  - the analytics: deduplication, ranking, traffic, punctuality,
  itineraries, quality, sketches, sampling, the route network and models.
* ``plans``      - ready-made queries over a folder of tables and the batch
  jobs that write reports and boards.
* ``streaming``  - Structured Streaming jobs over landing raw lines.
"""

__version__ = "0.1.0"
