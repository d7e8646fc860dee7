"""Set-based Spark jobs for two kinds of bulk table work.

* Billing: remove fractional leftovers of compensation credits, either by
  truncating the credit or by moving the rounding gap into the invoice, with
  exact decimal arithmetic, keyed updates written as new tables, an audit
  trail and an all-or-nothing publish step.
* Migration: move a large event table into a month-and-day partitioned
  layout, with schema and key checks, repeatable whole-day backfills, load
  logs, count reconciliation, column statistics and a guarded cut-over.

Every operator is a function from DataFrames to DataFrames built on the
public DataFrame API, so Catalyst plans, prunes and shuffles the work.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python helpers that run inside tasks (a text fold, a sorted fold) are shipped
# with the job by value, so executors need no copy of this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
