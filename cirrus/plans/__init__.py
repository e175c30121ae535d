"""Whole jobs and queries: functions of ``(spark, data_dir)`` returning a DataFrame."""
