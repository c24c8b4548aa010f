"""Transformations that build the star schema's dimension and fact tables from staging data."""
