"""amplicore: Spark jobs for microbiome study data.

The package turns public sequencing-archive run reports and documents into
validated sample and preparation sheets, cleans sequencing reads and screens
out host sequence, reshapes and models sparse feature tables, and builds
citation and patent summaries from saved web pages.

Layout:

* ``sources``   – readers that turn raw tables (reports, XML, YAML, FASTQ,
  SAM, HTML, feature tables) into typed long DataFrames.
* ``functions`` – Column expressions (name scrubbing, token coercion, entity
  decoding, k-mer encoding) that stay inside whole-stage code generation.
* ``operators`` – DataFrame -> DataFrame operators grouped by workflow.
* ``plans``     – end-to-end jobs taking ``(spark, data_dir)`` that read the
  input tables and compose operators; several carry reference SQL used by
  the tests.
* ``streaming`` – incremental read processing with Structured Streaming.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value for Python tasks.

    Pandas UDFs defined here then run on executors that do not have the
    package installed; a cluster that ships it with ``--py-files`` works
    the same way.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
