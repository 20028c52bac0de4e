"""Catalogue pipelines and the queries built on them."""
