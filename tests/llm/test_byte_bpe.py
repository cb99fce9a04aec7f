import base64
import hashlib
import random
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import settings

from stintwise.llm import tasks
from stintwise.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from tests.llm.made_up import generate_prose


def build_reference_encoder(rank_file: bytes):
    lines = map(bytes.split, rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: b"".join(
        struct.pack("<I", token_id) for token_id in encoding.encode_ordinary(text)
    )


@pytest.mark.parametrize("seed", range(5))
def test_matches_tiktoken_with_unreachable_tokens_and_shuffled_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)}
    )
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *rng.sample(multibyte_tokens, len(multibyte_tokens)),
    ]
    rank_file = b"\n".join(
        base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(tokens)
    )
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 60))) for _ in range(300)]
    expected = list(map(build_reference_encoder(rank_file), texts))
    assert ByteBpe(rank_file).encode(pa.array(texts)).to_pylist() == expected


def test_cache_returns_correct_values_after_eviction(monkeypatch):
    monkeypatch.setattr(tasks, "MEMO_BYTES", 2000)
    cache = tasks.ArrowCache(
        lambda words: [word.upper() for word in words], pa.string()
    )
    for seed in range(8):
        words = generate_prose(seed, 200).split()
        assert cache(pa.array(words)).to_pylist() == [word.upper() for word in words]


def test_batch_slices_splits_whole_batch_by_byte_size(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 10)
    texts = pa.array(["", "x" * 50, "abc", "x" * 8, "", "x" * 30])
    assert list(tasks.batch_slices(texts)) == [
        slice(0, 1),
        slice(1, 3),
        slice(3, 5),
        slice(5, 6),
    ]
