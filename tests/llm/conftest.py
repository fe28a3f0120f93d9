from hypothesis import HealthCheck, settings

# Generate the same examples on every run, regardless of machine load.
settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    max_examples=400,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")
