"""End-to-end jobs. Each validates its inputs, runs operators and publishes its result atomically."""
