import pytest
import tiktoken

from yardbook.llm.corpus import load_default_merges


@pytest.fixture(scope="session")
def merges():
    return load_default_merges()


@pytest.fixture(scope="session")
def library_encoding(merges):
    """Return a reference tiktoken encoding with the same vocabulary as ``merges``."""
    return tiktoken.Encoding(
        "same", pat_str=merges.pattern, mergeable_ranks=merges.ranks, special_tokens={}
    )
