"""Jobs that write the warehouse: the full build, partial loads, upserts and maintenance."""
