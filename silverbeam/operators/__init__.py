"""Reusable DataFrame operators: first-seen cohorts, current versions,
hierarchies, graph iterations, similarity joins, grid joins on the sphere,
exact samples, consecutive ranks and idempotent keyed merges."""
