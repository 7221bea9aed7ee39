"""DataFrame transformations for the shop's reports, inventory operations and models."""
