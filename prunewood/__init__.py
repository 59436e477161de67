"""Feature selection for binary classification on wide labelled tables, built on Spark.

The library chooses the ``k`` most useful columns of a wide table by two searches:
recursive elimination on random-forest importances and greedy forward selection on
cross-validated F1. Every step is a Spark DataFrame or MLlib job; only aggregates and
fitted models reach the driver.

Packages:

* ``prunewood.sources``   reading feature tables, writing tables, reports and models
* ``prunewood.functions`` column expressions shared by the operators
* ``prunewood.operators`` validation, splits, weights, preparation, forests, metrics,
                          elimination and pick steps, report reshaping
* ``prunewood.plans``     the two selection searches, the end-to-end jobs and the
                          table-level queries built from the operators
* ``prunewood.streaming`` scoring snapshot files as they arrive with a saved model
"""

__version__ = "0.1.0"
