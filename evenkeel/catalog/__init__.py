"""Analyses of a fleet of source and target databases, based on catalog snapshots."""
