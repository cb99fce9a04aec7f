import pyarrow as pa
import pytest
from hypothesis import settings
from tokenizers import Tokenizer, models, pre_tokenizers
from stintwise.llm.token_counts import build_token_counter


def test_whole_tokens_excludes_vocabulary_entries_unreachable_by_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    counter = build_token_counter("made_up.json", tokenizer.to_str().encode())
    assert counter.whole_tokens.to_pylist() == ["a", "ab", "b", "bc", "c"]
    assert list(counter.count(pa.array(["abc bc"]))) == [3]
