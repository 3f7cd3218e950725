import pytest


@pytest.fixture(scope="module", autouse=True)
def under_chosen_conditions(conditions):
    """Run every corpus test under repeated simulated executor loss when ``--harsh`` is set."""
