"""Readers turning raw input tables into typed DataFrames."""
