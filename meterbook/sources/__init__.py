"""Readers for usage data, the allocation registry and manually maintained inputs."""
