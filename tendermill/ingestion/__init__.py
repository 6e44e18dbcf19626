"""Unpack edition packages into the landing zone and load the landed files into the four stored tables."""
