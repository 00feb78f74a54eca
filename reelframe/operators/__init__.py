"""Reusable DataFrame operators: ranking, pairs, trends, quantiles, merges,
sequences, graph components and clustering."""
