"""Stateless DataFrame transformations used to build jobs."""
