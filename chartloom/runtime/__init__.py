"""Runtime utilities for Spark jobs: session setup, shared scratch storage and step execution."""
