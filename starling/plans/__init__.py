"""End-to-end jobs over a folder of staged tables.

Every job takes ``(spark, source_dir)`` and returns a DataFrame; jobs that
write tables write them under the shared working folder unless given a target.
"""
