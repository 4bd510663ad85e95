"""Spark jobs that report on the work of add-on reviewers."""
