"""Diagnostic reports for topics and brokers. They take topics or DataFrames and write no output."""
