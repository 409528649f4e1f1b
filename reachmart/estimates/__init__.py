"""Sketch-based reports that trade a bounded error for far less shuffling."""
