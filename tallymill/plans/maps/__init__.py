"""Load, audit and explore crowdsourced street map data."""
