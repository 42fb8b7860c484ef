"""DataFrame transformations. These write only to scratch tables."""
