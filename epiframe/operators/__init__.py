"""Reusable DataFrame -> DataFrame steps; compose them with ``DataFrame.transform``."""
