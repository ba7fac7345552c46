"""Pipelines that chain the load, build, test and verification steps."""
