"""Core computations, implemented as DataFrame-to-DataFrame transformations."""
