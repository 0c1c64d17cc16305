"""Structured Streaming jobs: route scorecards, revision feeds and raw on-time files, kept up to date
exactly once across stops and restarts."""
