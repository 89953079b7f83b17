"""End-to-end jobs: the model build, the revenue reports and the landing-zone loads."""
