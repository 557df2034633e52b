"""Identify persons of interest (POIs) from the pay and email records of a fraud investigation."""
