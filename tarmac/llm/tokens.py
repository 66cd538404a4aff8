"""Byte-level BPE token ids of texts, from a public vocabulary file."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable

# How the vocabulary's texts are split before merging.  The first pattern is
# the vocabulary's own; the second gives the same parts wherever no two white-space
# characters meet, and needs no look-ahead, which makes it a third faster.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT_SINGLE_SPACES = SPLIT.replace(r"|\s+(?!\S)", "")

ADJACENT_SPACES = re.compile(r"\s\s")
# Runs of white space that long exceed what the faster encoder's pattern can match.
LONG_SPACES = re.compile(r"\s{10000}")


def vocabulary_file() -> str:
    """The default vocabulary: ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@functools.cache
def encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """A function from a text to its token ids, those that the tokenizers library gives.

    ``vocabulary`` is a byte-level BPE file of that library; the same vocabulary as ranks lies beside it with the ending
    ``tiktoken``.  A faster encoder reads the ranks.  Texts with the name of a special token or
    with very long white space go to the library itself.
    """
    import tiktoken
    import tokenizers
    library = tokenizers.Tokenizer.from_file(vocabulary)
    special = [token.content for token in library.get_added_tokens_decoder().values()]
    with open(os.path.splitext(vocabulary)[0] + ".tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    exact, fast = (tiktoken.Encoding(os.path.basename(vocabulary), pat_str=pattern, mergeable_ranks=ranks,
                                     special_tokens={}) for pattern in (SPLIT, SPLIT_SINGLE_SPACES))

    def encode(text: str) -> list[int]:
        adjacent = ADJACENT_SPACES.search(text)
        if any(name in text for name in special) or (adjacent and LONG_SPACES.search(text, adjacent.start())):
            return library.encode(text, add_special_tokens=False).ids
        return (exact if adjacent else fast).encode_ordinary(text)
    return encode
