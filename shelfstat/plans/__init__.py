"""Loaders, checks, reports, profiles and load jobs."""
