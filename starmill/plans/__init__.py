"""End-to-end jobs for environment builds, tests, refreshes, CI and deployment."""
