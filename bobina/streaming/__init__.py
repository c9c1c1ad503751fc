"""Incremental jobs: results kept current while source files land in a folder."""
