"""Size threshold overrides that let small corpora exercise the large-scale code paths."""

import pytest


@pytest.fixture(params=["usual limits", "as if huge"])
def any_size(request, monkeypatch) -> None:
    limits = {
        "operators.lookup.BROADCAST_LIMIT_BYTES": 0,
        "operators.lookup.ROWS_PER_SALT": 10,
        "llm.blocks.BLOCK_BYTES": 12_000,
        "llm.blocks.PACKED_BYTES_AT_ONCE": 1,
        "llm.decontamination.INDEX_BYTES_AT_ONCE": 400_000,
        "llm.exchange.FAN_OUT": 3,
        "llm.language_model.BROADCAST_LIMIT_BYTES": -1,
        "llm.near_duplicates.MEMBERS_PER_SALT": 4,
        "llm.near_duplicates.TURN_GROWTH": 6,
        "llm.repeated_passages.AUTOMATON_BYTES": 300,
        "llm.repeated_passages.MATCHES_AT_ONCE": 50,
        "llm.repeated_passages.WINDOWS_PER_PASSAGE": 16,
        "llm.vector_search.COMPONENTS_PER_BLOCK": 4_000,
    }
    if request.param == "as if huge":
        for name, value in limits.items():
            monkeypatch.setattr(f"rainmorrow.{name}", value)
