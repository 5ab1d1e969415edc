"""ledgerfold: a business-registry ledger folded into versioned tables, answered with Spark.

The library turns a ledger of legal filings and the versioned tables it
produces (businesses, parties, roles, addresses, share classes) into
set-at-a-time DataFrame jobs: deadlines and good standing, point-in-time
snapshots, data-quality rules, statistical reports, publication feeds,
legacy-registry migration and synchronisation, and streaming payment and
message processing.

Every job is a pure function from DataFrames to a DataFrame; the
``run_*`` companions load the tables from a data folder given as an argument.
"""

DEFAULT_AS_OF = "2026-07-01 00:00:00"
LOCAL_ZONE = "America/Vancouver"
