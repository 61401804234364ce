from hypothesis import HealthCheck, settings

settings.register_profile(
    "corpus", deadline=None, database=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("corpus")
