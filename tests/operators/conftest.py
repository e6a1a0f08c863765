import pandas as pd
import pytest

from tests.support.frames import to_spark


@pytest.fixture(scope="session")
def tiny_curve(spark):
    """Twelve observations whose expected fits were computed independently of this library."""
    x = [50.0, 60, 70, 70, 85, 100, 100, 120, 150, 175, 200, 230]
    y = [38.0, 34, 32, 29, 26, 22, 20, 18, 15, 14, 12, 13]
    return to_spark(spark, pd.DataFrame({"id": range(1, 13), "x": x, "y": y}))


@pytest.fixture(scope="session")
def points(spark):
    """Return a factory that builds a DataFrame of query points from x values."""
    return lambda *x: to_spark(spark, pd.DataFrame({"x": x}, dtype=float))
