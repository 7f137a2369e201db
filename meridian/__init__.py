"""Experiment analytics and model monitoring on Spark.

Every job takes row-level tables and answers for all experiments, features,
models or series in one Spark plan: arm assignment and A/B tests, stopping
rules and winner selection, segment effects, business impact and ROI, time
series patterns, drift, classifier evaluation and retraining triggers.

Layout:
    functions/  column expressions (distribution functions, hashing)
    sources/    table readers, shared row cleaning, sinks
    operators/  DataFrame -> DataFrame operators, one module per area
    plans/      jobs that bind operators to the stored tables
    streaming/  Structured Streaming forms of the monitoring jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value so Python workers need no install."""
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_by_value()
