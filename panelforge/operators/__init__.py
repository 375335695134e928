"""Reusable distributed operators: latest filings, quarterly flows, graph closure, quantiles, ranking."""
