"""DataFrame-to-DataFrame transformations over events and languages."""
