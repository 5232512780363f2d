"""Runtime utilities for all jobs: session setup, shared scratch space and parallelism."""
