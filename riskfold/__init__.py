"""riskfold: credit-default feature engineering, encoding, cross-validation and blending on Spark.

The library turns relational loan-applicant history (an applicant table plus six history tables)
into one wide feature row per applicant, prepares model matrices, cross-validates models,
and blends their scores into a submission. Every job is expressed with the DataFrame API so
Catalyst plans it and the work is partitioned by key across the cluster.

Sub-packages:

* ``sources``   - reading and validating the raw tables, the prediction store, submission files.
* ``functions`` - column expressions (safe division, sentinel clearing, row statistics, normal quantile).
* ``operators`` - reusable DataFrame operators (aggregation specs, exact ranks, encoders, metrics).
* ``plans``     - the credit recipes and reports built from the operators (one function per job).
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
