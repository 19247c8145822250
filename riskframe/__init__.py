"""riskframe: fraud scoring of insurance claims on Spark DataFrames.

Subpackages:

* ``sources``   -- reading claim history, raw intake lines and logged scores; writing results.
* ``functions`` -- column expressions and distributed helpers (exact quantiles, ordered positions).
* ``operators`` -- DataFrame -> DataFrame building blocks: features, preparation, sampling,
                   models, metrics, scoring and profiling.
* ``plans``     -- end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
