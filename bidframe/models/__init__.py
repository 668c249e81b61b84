"""Trainers.  Per-iteration work is a distributed pass; the driver holds weights only."""
