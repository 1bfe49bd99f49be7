"""The clinic's business rules and reports, implemented as DataFrame transformations."""
