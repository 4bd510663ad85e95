"""Estimates and fitted models over the review history."""
