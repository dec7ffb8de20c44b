"""Batch jobs. Each takes ``(spark, data_dir, settings)``, writes its tables and returns the main one."""
