"""General-purpose, skew-resistant DataFrame operators that never send a huge group to one task."""
