"""Reusable DataFrame operators: latest group per key, change folding, ordinals, ordered replay, key restriction."""
