"""Composed jobs: the reporting models and the daily batch."""
