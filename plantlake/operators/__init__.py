"""DataFrame-to-DataFrame transformations that maintain no tables of their own."""
