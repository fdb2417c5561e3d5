"""Whole analyses and jobs composed from sources and operators."""
