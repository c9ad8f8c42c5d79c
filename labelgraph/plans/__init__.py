"""Multi-step jobs that persist their results: list builds, releases and upserts."""
