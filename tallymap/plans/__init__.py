"""Core query plans for turnout: elections, voters, registrations and buckets.

Functions take cleaned DataFrames and return lazy ones. Elections are represented as a column, not looped over.
"""
