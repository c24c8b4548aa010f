"""Catalogue cleaning and matching of logged song titles and artist names to catalogue records."""
