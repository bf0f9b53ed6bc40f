"""Readers, writers and generators of the warehouse and retweet tables."""
