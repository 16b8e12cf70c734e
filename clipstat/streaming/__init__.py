"""Continuous jobs: the same analyses kept current as rows arrive."""
