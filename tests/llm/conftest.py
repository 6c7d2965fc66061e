import base64

import pytest

from ridemart.llm.tokenizer import Tokenizer
from ridemart.session import temporary_settings


@pytest.fixture(autouse=True)
def spread_out(spark):
    """Keep small inputs in multiple partitions to expose bugs in keys or cross-partition offsets."""
    settings = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


def _load_tokenizer(vocab_dir, filename, merges):
    tokens = [bytes([byte]) for byte in range(256)] + merges
    lines = (
        base64.b64encode(token) + b" %d\n" % rank for rank, token in enumerate(tokens)
    )
    (vocab_dir / filename).write_bytes(b"".join(lines))
    return Tokenizer.load(filename, str(vocab_dir))


@pytest.fixture(scope="session")
def byte_tokenizer(tmp_path_factory):
    """Return a tokenizer with a synthetic vocabulary of one token per byte."""
    return _load_tokenizer(tmp_path_factory.mktemp("vocabulary"), "bytes.tiktoken", [])


@pytest.fixture(scope="session")
def pair_tokenizer(tmp_path_factory):
    """Return a byte-level tokenizer with one additional merged token, 'ab'."""
    return _load_tokenizer(
        tmp_path_factory.mktemp("vocabulary"), "pairs.tiktoken", [b"ab"]
    )
