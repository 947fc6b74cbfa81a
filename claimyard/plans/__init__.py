"""End-to-end batch jobs. Each composes operators and publishes all its outputs atomically."""
