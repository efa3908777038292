"""Count the tokens of texts with a word-level shortcut in front of the tokenizer.

For vocabularies that mark word ends and drop white space, a text's tokens are those of its
white-space-separated pieces. Before any text is read, every vocabulary entry that stands for a
whole word is encoded by itself: those that give exactly one token are proved to be single
tokens. A piece is cut into pre-tokens; the proved ones count one each, and only the rest go
through the tokenizer's merges. Counts of pieces are kept for the next texts in a cache of
bounded size.
"""

from __future__ import annotations

import functools
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.words import text_slices

#: Pieces, and pre-tokens, whose counts are kept at a time, and the longest piece kept, in bytes.
CACHE_SIZE, CACHED_BYTES = 700_000, 64

#: The split into pre-tokens that the shortcut knows; other vocabularies are refused.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Characters outside the Latin blocks, whose class may differ between Unicode versions.
_UNSTABLE = regex.compile(r"[^\x21-\x7E\u00A1-\u024F]")


class TokenCounter:
    """Token counts of texts by the tokenizer in ``path``, as ``encode(..., add_special_tokens=False)`` gives them."""

    def __init__(self, path: str):
        import json

        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(self._tokenizer.to_str())
        end = spec["model"].get("end_of_word_suffix")
        if not end or SPLIT not in json.dumps(spec["pre_tokenizer"], ensure_ascii=False).replace("\\\\", "\\"):
            raise ValueError(f"{path}: not a vocabulary with word ends and the known split")
        self._special = [t["content"] for t in spec["added_tokens"]]
        self._split = regex.compile(SPLIT)
        words = [w[:-len(end)] for w in spec["model"]["vocab"] if w.endswith(end) and w.isascii()]
        self.whole = {w for w, n in zip(words, self._merged(words)) if n == 1 and self._split.fullmatch(w)}
        self._pieces: dict[bytes, int] = {}
        self._part_counts: dict[str, int] = dict.fromkeys(self.whole, 1)

    def _merged(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged_parts(self, parts: list[str]) -> list[int]:
        """Token counts of single pre-tokens: many are merged as one text and told apart by their place in it."""
        out: list[int] = []
        for i in range(0, len(parts), 5000):
            some = parts[i:i + 5000]
            places = self._tokenizer.encode(" ".join(some), add_special_tokens=False).word_ids
            out += np.bincount(np.array(places, dtype=np.int64), minlength=len(some)).tolist()
        return out

    def _parts(self, text: str) -> list[str] | None:
        """The pre-tokens of a piece; None where only the tokenizer itself can tell."""
        if text.isascii():
            if text.isalpha():
                return [text.lower()]
        elif _UNSTABLE.search(text):
            return None
        if "<" in text and any(s in text for s in self._special):
            return None
        return self._split.findall(unicodedata.normalize("NFC", text).lower())

    def _learn(self, pieces: list[bytes]) -> dict[bytes, int]:
        """Token counts of pieces that hold no ASCII white space."""
        texts = [p.decode("utf-8", "replace") for p in pieces]
        parts = list(map(self._parts, texts))
        known = self._part_counts
        rest = list({x for some in parts if some for x in some}.difference(known))
        if len(known) + len(rest) > CACHE_SIZE:
            known.clear()
            known.update(dict.fromkeys(self.whole, 1))
            rest = list({x for some in parts if some for x in some}.difference(known))
        known.update(zip(rest, self._merged_parts(rest)))
        odd = [t for t, some in zip(texts, parts) if some is None]
        merged = iter(self._merged(odd))
        return {piece: next(merged) if some is None else sum(map(known.__getitem__, some))
                for piece, some in zip(pieces, parts)}

    def count(self, texts: list[bytes]) -> list[int]:
        """The number of tokens of each UTF-8 text."""
        split = [t.split() for t in texts]
        need = set().union(*split)
        if len(self._pieces) + len(need) > CACHE_SIZE:
            self._pieces = {}
        new = self._learn(list(need.difference(self._pieces)))
        known = self._pieces
        known.update(new)
        out = [sum(map(known.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > CACHED_BYTES:
                del known[piece]
        return out


@functools.cache
def token_counter(path: str) -> TokenCounter:
    """The counter of this process for ``path``; the tasks of a worker share what it has learnt."""
    return TokenCounter(path)


def token_count(text: Column, path: str) -> Column:
    """The number of tokens of each whole text; null for a null text."""

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = token_counter(path)
        for batch in batches:
            out: list[int] = []
            for part in text_slices(batch, 1 << 20):
                out += counter.count([t or b"" for t in part.cast(pa.binary()).to_pylist()])
            yield pa.array(out, pa.int64())

    return F.when(text.isNotNull(), counted(text))


def with_token_counts(docs: DataFrame, path: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    A null or empty text has 0 bytes and 0 tokens. Repeated rows are counted each. Columns of
    ``docs`` with the names of the added ones are replaced.
    """
    tokens = F.coalesce(token_count(F.col(text), path), F.lit(0).cast("long"))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return docs.withColumns({"n_bytes": size, "n_tokens": tokens}).withColumn("over_limit", F.col("n_tokens") > limit)
