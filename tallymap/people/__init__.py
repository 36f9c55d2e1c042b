"""Voting behaviour over time, covering every election in the history, with or without a statistics file."""
