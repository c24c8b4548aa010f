"""Reports on song popularity, audience, session behaviour and service health."""
