"""fareflow: trip-record analytics on Spark.

Reads raw taxi trip records and the zone lookup, cleans and enriches the
trips once (zones, calendar fields, duration) and derives a catalogue of
reports on demand, distance, tips, revenue and payment from the enriched
table. Every step is a DataFrame transformation planned by Catalyst; the
batch jobs, streaming jobs and graph/ML analyses build on the same pieces.

Layout:

* ``fareflow.schema``      column names and types of the inputs and outputs
* ``fareflow.sources``     table, CSV and log readers and report writers
* ``fareflow.functions``   column expressions (calendar, parsing, predicates)
* ``fareflow.operators``   reusable DataFrame operators (cleaning, lookups,
                           aggregations, ranking, graph, sampling, models)
* ``fareflow.plans``       the named reports, analyses and batch jobs
* ``fareflow.streaming``   Structured Streaming ingest and windowed counts
"""

__version__ = "0.1.0"
