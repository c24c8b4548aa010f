import pytest

from playmart.llm.bpe import BytePairCodec


@pytest.fixture(scope="session")
def codec():
    return BytePairCodec.from_rank_file()
