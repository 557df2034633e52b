"""Email authorship attribution using text features."""
