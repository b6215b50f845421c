"""Readers: topic exports and broker topics, partitioned tables, manifests, commit logs."""
