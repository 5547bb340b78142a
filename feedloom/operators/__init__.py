"""DataFrame-to-DataFrame transformations that neither read from paths nor modify the lake."""
