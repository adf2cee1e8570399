"""Flight, aircraft, traffic and receiver reports, implemented as DataFrame transformations."""
