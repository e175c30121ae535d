"""Learned fills for missing values, trained with Spark ML."""
