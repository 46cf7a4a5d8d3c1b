"""Operators that turn raw documents into training data: filtering, deduplication, packing, sharding."""
