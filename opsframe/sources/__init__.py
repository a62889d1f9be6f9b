"""Readers and decoders for the tables, listings and log lines the jobs receive."""
