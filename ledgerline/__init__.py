"""ledgerline: Spark-native building blocks for everyday data-engineering jobs.

The library covers six families of work, each as composable DataFrame
operators plus end-to-end jobs:

* field-level change auditing of a mutable users table, with daily CSV exports;
* event analytics: incremental daily rollups from mergeable sketch states,
  first-activity cohorts and 7-day retention, time-to-live expiry;
* archiving of inactive users from a document collection into an archive;
* a duplicate-safe relay of outbox rows through a message topic into a sink;
* ingestion of dropped CSV files with per-file validation, outputs and ledger;
* versioned object stores (current view, history, expiry) and the profiling,
  repair and reporting of retail transactions.

Operators live in :mod:`ledgerline.operators`, jobs with their I/O steps in
:mod:`ledgerline.plans`, streaming jobs in :mod:`ledgerline.streaming`.
"""

__version__ = "0.1.0"
