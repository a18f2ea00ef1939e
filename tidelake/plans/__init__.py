"""Analytic queries over the ingested tables, each a function of DataFrames."""
