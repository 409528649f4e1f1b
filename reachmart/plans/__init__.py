"""Multi-step batch jobs that write tables: landing, refreshes, merges, history and erasure."""
