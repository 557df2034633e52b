"""Exploratory and experimental analyses of passenger, wine, reaction time and chopstick data."""
