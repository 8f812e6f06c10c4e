"""Batch jobs over the store tables and the standard report set, each a function of ``(spark, folder)``."""
