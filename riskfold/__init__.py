"""riskfold: tabular credit-risk scoring as Spark jobs.

The package profiles and cleans related credit tables, rolls loan and
payment histories up to one row per applicant, selects features by forest
importance, and trains, evaluates and applies binary classifiers.  Every
step is a DataFrame or MLlib job; only statistics and model parameters
reach the Spark driver.

Layout:

* ``sources``    reading the tables (declared types, NaN read as missing) and
                 writing result tables, CSV files and predictions.
* ``functions``  column expressions shared by the jobs (missing tests,
                 status severity, safe ratios, quoting).
* ``operators``  reusable DataFrame operators: profiling, fills, encodings,
                 aggregation specs, joins, ranking, sampling, selection,
                 dimensionality reduction, models and evaluation.
* ``plans``      the end-to-end jobs, each a function of
                 ``(spark, tables_dir)`` returning a DataFrame.
* ``streaming``  incremental versions of the history jobs.
"""

__version__ = "0.1.0"
