"""Column expressions shared by the jobs: calendar arithmetic, identifier checks and JSON parsing."""
