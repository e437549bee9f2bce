"""End-to-end jobs that read inputs, compose operators and publish the results."""
