"""Exact token counts for BPE tokenizers, without running the merges on most words.

A tokenizer splits a text into *pre-tokens* and merges the symbols of each into tokens. Most
pre-tokens in real text encode to a single token. Vocabulary membership does not guarantee this,
because the merges may never produce that string, so every vocabulary entry is encoded once up
front. Pre-tokens verified to be a single token count as 1, and only the rest go through BPE merges.
"""

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm.piece_counts import PieceCounter
from starloom.llm.tasks import readable_text, ship_library
from starloom.llm.texts import iter_text_batches

# The pre-token pattern of word-level BPE vocabularies. It never matches whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT_CONFIG = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers whose output for a whitespace-delimited word does not depend on the surrounding text.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_CACHE_SIZE = 1 << 19
_MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class TokenCounter:
    """A BPE token counter with a fast path for pre-tokens known to encode to a single token.

    Attributes:
        added_tokens: Strings, such as special tokens, that the tokenizer handles separately.
        by_word: Whether a text's token count equals the sum of its individual words' counts.
    """

    tokenizer: Tokenizer
    whole_tokens: frozenset[str]
    added_tokens: tuple[str, ...]
    by_word: bool

    @classmethod
    def prove(cls, tokenizer: Tokenizer) -> "TokenCounter":
        """Build a counter by finding the vocabulary entries that encode to a single token."""
        config = json.loads(tokenizer.to_str()) | {"truncation": None, "padding": None}
        if config["model"]["type"] != "BPE" or config["model"]["dropout"]:
            raise ValueError("Only BPE tokenizers without dropout can be counted")
        tokenizer = Tokenizer.from_str(json.dumps(config))
        word_suffix = config["model"]["end_of_word_suffix"] or ""
        tokenize = tokenizer.model.tokenize
        vocab = {token.removesuffix(word_suffix) for token in config["model"]["vocab"]}
        whole_tokens = frozenset(entry for entry in vocab if len(tokenize(entry)) == 1)

        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        added_tokens = [token["content"] for token in config["added_tokens"]]
        normalizers = _get_component_steps(config["normalizer"], "normalizers")
        by_word = (
            all(step in _LOCAL_NORMALIZERS for step in normalizers)
            and _get_component_steps(config["pre_tokenizer"], "pretokenizers")[:1]
            == [_WORD_SPLIT_CONFIG]
            and all(token.split() == [token] for token in added_tokens)
        )
        return cls(
            tokenizer,
            whole_tokens,
            tuple({*added_tokens, *map(normalize, added_tokens)}),
            by_word,
        )

    def count(self, text: str) -> int:
        """Count the tokens in a text, excluding special tokens that would be added around it."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        for token in self.added_tokens:
            if token in text or token in normalized:
                return len(self.tokenizer.encode(text, add_special_tokens=False))
        total = 0
        for pre_token, _ in (
            pre_tokenizer.pre_tokenize_str(normalized)
            if pre_tokenizer
            else [(normalized, None)]
        ):
            total += (
                1
                if pre_token in self.whole_tokens
                else len(self.tokenizer.model.tokenize(pre_token))
            )
        return total


def load_token_counter(
    file: str, folder: str | None = None
) -> TokenCounter | PieceCounter:
    """Load a token counter from a SentencePiece ``.model`` or a ``tokenizers`` file.

    The file is only needed on the driver. Relative paths are resolved against ``folder``, which
    defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    folder = os.environ.get("TOKENIZER_DIR", "") if folder is None else folder
    path = os.path.join(folder, file)
    if path.endswith(".model"):
        return PieceCounter.prove(SentencePieceProcessor(model_file=path))
    return TokenCounter.prove(Tokenizer.from_file(path))


def count_tokens(
    documents: DataFrame, counter: TokenCounter | PieceCounter
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each ``text``, without a shuffle.

    Null and empty texts have 0 tokens. No truncation or padding is applied, and no special tokens
    are added. Following each library's default, a special token that appears in the text is one
    token for ``tokenizers`` and plain text for SentencePiece. Each row is counted independently,
    including duplicates.
    """
    ship_library(documents.sparkSession)

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_count = lru_cache(_WORD_CACHE_SIZE)(counter.count)

        def count(text: str) -> int:
            return (
                cached_count(text)
                if len(text) <= _MAX_CACHED_WORD_LENGTH
                else counter.count(text)
            )

        for batch in batches:
            texts = batch.fill_null("")
            batch_slices = iter_text_batches(texts, max_bytes=8 << 20, max_rows=1 << 14)
            yield pa.concat_arrays(
                [
                    _sum_token_counts(texts[batch_slice], counter.by_word, count)
                    for batch_slice in batch_slices
                ]
            )

    return documents.withColumn("n_tokens", count_tokens_udf(readable_text()))


def _sum_token_counts(
    texts: pa.Array, by_word: bool, count_fn: Callable[[str], int]
) -> pa.Array:
    """Count tokens once per distinct word (or text, if not ``by_word``) and sum them per text."""
    if by_word:
        chunks = pc.ascii_split_whitespace(texts)
    else:
        chunks = pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)
    dict_encoded = chunks.flatten().dictionary_encode()
    counts = np.fromiter(
        map(count_fn, dict_encoded.dictionary.to_numpy(zero_copy_only=False)), np.int64
    )
    prefix_sums = np.append(0, np.cumsum(counts[dict_encoded.indices.to_numpy()]))
    return pa.array(np.diff(prefix_sums[chunks.offsets.to_numpy()]))


def _get_component_steps(config: dict | None, steps_key: str) -> list[dict]:
    """List the steps of a normalizer or pre-tokenizer, which may be absent, single or a sequence."""
    return config.get(steps_key, [config]) if config else []
