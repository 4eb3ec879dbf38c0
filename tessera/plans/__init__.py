"""Whole jobs: read the tables of a data folder, run the operators, write outputs."""
