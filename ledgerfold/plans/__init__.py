"""Registry jobs. Each module holds pure DataFrame functions and ``run_*``
companions taking ``(spark, data_dir)`` that scan the tables they need."""
