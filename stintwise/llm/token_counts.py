"""Exact token counting that skips BPE merges for pre-tokens known to be a single token.

A vocabulary entry does not always encode to one token, because the merges may never produce it.
Each entry is therefore encoded once before the job, and those that yield a single token are stored
in a lookup set. Pre-tokens in that set count as one. The rest are encoded once per distinct value.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stintwise.llm.columns import sanitize_text
from stintwise.llm.tasks import ArrowCache, TransientCacheMixin, share, batch_slices


class TokenCounter(TransientCacheMixin, ABC):
    """Base token counter for tokenizers that encode each pre-token independently."""

    def __init__(self, vocabulary: Iterable[str]):
        entries = sorted(vocabulary)
        counts = self.merged_counts(entries)
        single_tokens = [
            entry for entry, count in zip(entries, counts, strict=True) if count == 1
        ]
        self.whole_tokens = pa.array(single_tokens, pa.string())

    @abstractmethod
    def pre_tokens(self, text: str) -> list[str]:
        """Split text into pre-tokens. No token spans a pre-token boundary."""

    @abstractmethod
    def merged_counts(self, pre_tokens: list[str]) -> list[int]:
        """Return the token count of each pre-token after applying the merges."""

    @cached_property
    def _memo(self) -> ArrowCache:
        return ArrowCache(self.merged_counts, pa.int32())

    def count(self, texts: pa.Array) -> np.ndarray:
        split_texts = [
            pa.array(self.pre_tokens(text.as_py()), pa.string()) for text in texts
        ]
        pre_tokens = pa.concat_arrays(split_texts)
        needs_merge = ~pc.is_in(pre_tokens, value_set=self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(pre_tokens), np.int64)
        counts[needs_merge] = self._memo(pre_tokens.filter(needs_merge))
        prefix_sums = np.concatenate([[0], counts.cumsum()])
        return np.diff(prefix_sums[np.cumsum([0, *map(len, split_texts)])])


class SentencePieceCounter(TokenCounter):
    """Token counter for SentencePiece models whose only normalization is a leading space."""

    SPACE = "▁"
    WORD = re.compile(" +[^ ]*")

    def __init__(self, model_bytes: bytes):
        self.model = SentencePieceProcessor(model_proto=model_bytes)
        pieces = [
            self.model.id_to_piece(piece_id).replace(self.SPACE, " ")
            for piece_id in range(self.model.get_piece_size())
        ]
        probe = "A  ﬁ\té \n "
        preserves_text = self.model.normalize(probe) == f" {probe}".replace(
            " ", self.SPACE
        )
        if not preserves_text or any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError("the model normalises texts or has pieces that span words")
        super().__init__(piece for piece in pieces if piece.startswith(" "))

    def pre_tokens(self, text: str) -> list[str]:
        return self.WORD.findall(" " + text.replace(self.SPACE, " ")) if text else []

    def merged_counts(self, pre_tokens: list[str]) -> list[int]:
        # The model re-adds the leading space except on empty input, so count a lone space as one.
        encoded = self.model.encode([word[1:] for word in pre_tokens], num_threads=1)
        return [len(ids) or 1 for ids in encoded]


class JsonTokenizerCounter(TokenCounter):
    """Token counter for ``tokenizers`` JSON files. Each added token in the text counts as one."""

    ADDED = ""

    def __init__(self, tokenizer_bytes: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if self.tokenizer.pre_tokenizer is None or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        ):
            raise ValueError(
                "the tokenizer has no pre-tokens, or added tokens that need context"
            )
        literals = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self.added = re.compile("|".join(map(re.escape, literals)) or "(?!)")
        super().__init__(self.tokenizer.get_vocab(with_added_tokens=False))

    def pre_tokens(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        words = []
        for segment in self.added.split(text):
            normalized = normalizer.normalize_str(segment) if normalizer else segment
            words += [
                word for word, _ in pre_tokenizer.pre_tokenize_str(normalized) if word
            ]
            words.append(self.ADDED)
        return words[:-1]

    def merged_counts(self, pre_tokens: list[str]) -> list[int]:
        tokenize = self.tokenizer.model.tokenize
        return [1 if word == self.ADDED else len(tokenize(word)) for word in pre_tokens]


def build_token_counter(file_name: str, content: bytes) -> TokenCounter:
    """Build a counter from a ``.json`` or ``.model`` file, precomputing its single-token set."""
    return (
        JsonTokenizerCounter(content)
        if file_name.endswith(".json")
        else SentencePieceCounter(content)
    )


def count_tokens(
    docs: DataFrame, counter: TokenCounter, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full text excluding BOS and EOS tokens.

    Null and empty texts count as zero. Duplicate rows are preserved, and no shuffle is needed.
    """
    shared_counter = share(docs.sparkSession, counter)

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    shared_counter.value.count(texts[rows])
                    for rows in batch_slices(texts)
                ]
            )
        )

    return docs.withColumn("n_tokens", count(sanitize_text(text_column)))
