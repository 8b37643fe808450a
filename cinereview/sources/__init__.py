"""Inputs and outputs: table loading, landing-line parsers, text readers and writers, snapshots."""
