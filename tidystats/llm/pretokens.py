"""Cutting texts into stretches that never share a token with their neighbours."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Cuts text into the pieces that byte-level BPE encodes one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space before which a cut could part a token: it neither follows a
# visible character nor stands right before one.
_LONG_SPACE = regex.compile(r"\s[ \n](?!\S)")
_WORD = regex.compile(r"\s*\S+|\s+")
# A byte that UTF-8 never holds marks the cuts.
_CUT = b"\xff"


def pre_tokens(texts: Sequence[str], whole: Callable[[str], bool] = lambda text: False
               ) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Codes of the pre-tokens of all texts, where each text starts in them, and the distinct pre-tokens.

    A pre-token is a word with the white space before it. The split pattern
    never matches across such a border, so encoding pre-tokens one by one
    gives the ids of the whole text. A text for which ``whole`` holds is one
    pre-token. The starts have one entry more than there are texts.
    """
    marked = []
    for text in texts:
        if whole(text):
            marked.append(text.encode())
        elif _LONG_SPACE.search(text):
            marked.append(_CUT.join(word.encode() for word in _WORD.findall(text)))
        else:
            marked.append(text.encode().replace(b" ", b"\xff ").replace(b"\n", b"\xff\n"))
    cut = pc.split_pattern(pa.array(marked, pa.large_binary()), _CUT)
    coded = cut.flatten().dictionary_encode()
    distinct = [word.decode() for word in coded.dictionary.to_pylist()]
    return coded.indices.to_numpy(), cut.offsets.to_numpy(), distinct
