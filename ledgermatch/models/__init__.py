"""Scoring and forecasting models. They prioritize work and inform rules but never decide a match."""
