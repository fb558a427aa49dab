"""Token counts without token ids.

The pieces of a pre-token are counted once for each distinct pre-token. The
counts are then joined to the pre-tokens of each document and summed, so no
document's ids are ever built. Documents are read where they lie: nothing is
shuffled, and a task holds one slice of texts and its distinct pre-tokens.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tidystats.llm.pretokens import pre_tokens
from tidystats.llm.texts import id_and_text, map_slices


class PieceCounter:
    """Counts the pieces of pre-tokens, keeping up to ``keep`` counts from one call to the next."""

    def __init__(self, definition: str, keep: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer, self.keep = Tokenizer.from_str(definition), keep
        self.known: dict[str, int] = {}
        #: Strings that the tokenizer looks for inside texts.
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def has_special(self, text: str) -> bool:
        return any(string in text for string in self.special)

    def counts(self, words: list[str], step: int = 20_000) -> np.ndarray:
        if len(self.known) > self.keep:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        for some in (new[start:start + step] for start in range(0, len(new), step)):
            self.known.update(zip(some, map(len, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)),
                                  strict=True))
        return np.array([self.known[word] for word in words], np.int64)


@lru_cache(maxsize=1)
def _counter(definition: str) -> PieceCounter:
    return PieceCounter(definition)


def token_counts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every text: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer_json`` is the definition of a byte-level tokenizer in the
    format of the ``tokenizers`` library. Special strings inside a text count
    as that library counts them; none is added. A NULL text counts as empty,
    an empty text has no tokens, repeated rows each give a row, and other
    columns are ignored. ``over_limit`` marks texts of more than ``limit`` tokens.
    """
    def count(rows: pa.RecordBatch) -> pa.RecordBatch:
        counter = _counter(tokenizer_json)
        codes, starts, words = pre_tokens(rows["text"].to_pylist(), counter.has_special)
        sums = np.concatenate([[0], np.cumsum(counter.counts(words)[codes])])
        tokens = sums[starts[1:]] - sums[starts[:-1]]
        lengths = pc.binary_length(rows["text"]).cast(pa.int64())
        return pa.RecordBatch.from_arrays(
            [rows["id"], lengths, pa.array(tokens), pa.array(tokens > limit)],
            ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return map_slices(id_and_text(docs, id_col, text_col), count,
                      "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
