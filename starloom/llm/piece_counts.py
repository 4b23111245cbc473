"""Token counting for SentencePiece BPE models, with a fast path for single-token words.

These models have no pre-tokenizer: whitespace is replaced by a marker and merges apply to the whole
text. However, if no piece contains a marker after a non-marker character, no merge can cross a word
boundary. Each word and its leading markers then form a pre-token that can be encoded independently.
"""

import re
from collections import Counter
from dataclasses import dataclass

from sentencepiece import SentencePieceProcessor

_PRE_TOKEN_PATTERN = re.compile("▁*[^▁]+|▁+")
_CROSS_WORD_PATTERN = re.compile("[^▁]▁")
# A serialized ``normalizer_spec`` that disables character mapping, the dummy prefix and whitespace
# removal. Appending it to a serialized model overrides those three fields through protobuf merging.
_IDENTITY_NORMALIZER_PROTO = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


@dataclass(frozen=True)
class PieceCounter:
    """SentencePiece token counter that skips encoding pre-tokens verified to be a single piece.

    Attributes:
        merger: The model with normalization disabled, for already normalized pre-tokens.
    """

    model: SentencePieceProcessor
    merger: SentencePieceProcessor
    whole_tokens: frozenset[str]

    # Whitespace also produces tokens, so counting only the words would undercount.
    by_word = False

    @classmethod
    def prove(cls, model: SentencePieceProcessor) -> "PieceCounter":
        """Build a counter by checking which vocabulary pieces encode to a single token."""
        pieces = model.id_to_piece(list(range(model.get_piece_size())))
        if "▁" not in pieces or any(map(_CROSS_WORD_PATTERN.search, pieces)):
            raise ValueError(
                "Only models whose pieces stay within a word can be counted"
            )
        model_proto = model.serialized_model_proto() + _IDENTITY_NORMALIZER_PROTO
        merger = SentencePieceProcessor(model_proto=model_proto)
        whole_tokens = frozenset(
            piece for piece in pieces if len(merger.encode(piece)) == 1
        )
        return cls(model, merger, whole_tokens)

    def count(self, text: str) -> int:
        """Count the tokens in a text, excluding BOS and EOS tokens."""
        pre_tokens = Counter(_PRE_TOKEN_PATTERN.findall(self.model.normalize(text)))
        return sum(
            (
                frequency
                if word in self.whole_tokens
                else frequency * len(self.merger.encode(word))
            )
            for word, frequency in pre_tokens.items()
        )
