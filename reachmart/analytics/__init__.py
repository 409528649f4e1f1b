"""Exact reports on campaigns, users, revenue, attribution and identities."""
