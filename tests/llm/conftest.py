import pytest


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, blank, repeated, long and non-Latin."""
    base = "The quick brown fox jumps over the lazy dog while forty-two other animals look on from the old wooden fence. "
    return [None, "", " \n\t", "a", "don't stop's", base * 3, base * 3, "x" * 30_000, "ab " * 9_000, "été déjà vu 世界 " * 40,
            "12 34!?   \x1c\x85 tail  ", "I said " + base + "and left.", base.upper()]
