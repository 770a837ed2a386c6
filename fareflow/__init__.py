"""fareflow: trip-record analytics on Spark.

Monthly landed trip files are ingested once into typed, month-partitioned batch
tables, staged and unified with zone enrichment, upserted incrementally and rolled
up into daily-performance, hourly-demand and origin-destination marts. Around that
core sit a library of data-quality checks and reshaping operators, hourly demand
features and a Spark ML forecaster, and centrality metrics of the zone graph.

Every operator is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function so that Catalyst sees the whole plan.
"""

__version__ = "0.1.0"
