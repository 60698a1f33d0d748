"""DataFrame operators: pipeline steps and skew-resistant utilities."""
