"""Brute-force reference implementations of the queries. They loop over lists of dicts and use no library code."""
