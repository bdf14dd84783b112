"""gleaner: Spark jobs over captured second-hand marketplace listings and web pages.

The package starts where fetching ends. Its inputs are tables (or streams) of
already captured list pages, item pages, extracted cards and item details; its
outputs are cleaned, deduplicated and enriched listing tables, title classes,
page digests, reports and CSV/JSON/Parquet exports.

Layout:

* ``functions`` -- Column -> Column expressions (text, prices, URLs, JSON lines).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans`` -- end-to-end jobs and reports that read a folder of tables.
* ``sources`` -- table readers and file sinks.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle the package's functions by value when Spark sends Python code to
    its workers, so that pandas UDFs (page parsing, encoders) run on executors
    where the package is not installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
