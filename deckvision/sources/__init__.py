"""Readers and writers for input tables, CSV manifests, image directories and job outputs."""
