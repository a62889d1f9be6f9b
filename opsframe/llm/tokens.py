"""Token ids of whole documents, from a tokenizer file.

Python workers keep one tokenizer each, for all their tasks, and a memo of word parts with a bound in bytes. A null or
empty text gives the end id alone. The tokenizer must be one that drops white space.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa

from opsframe.llm.words import slices

# A token id is four bytes, little-endian on every machine Spark supports here.
# Bytes of memoized parts per worker, what a part takes beside its letters and ids, and the longest such part:
_MEMO_BYTES, _PART_BYTES, _MEMO_LENGTH = 64 << 20, 200, 64

# Lower-case letters and numbers among the characters of simple texts, for patterns that name them by property:
_LETTERS, _NUMBERS = "a-zªµºß-öø-ſ", "0-9²³¹¼-¾"


class Encoder:
    """Token ids of texts, as bytes.

    The tokenizer lower-cases a text, splits it by a pattern, and merges letters within each part. Parts repeat far more
    than texts do, so texts of Latin letters, digits and signs are split here, and each part is merged once: a part alone
    gives the ids that it gives within a text. Texts with other letters, or with anything like a special token, go
    through the tokenizer as a whole.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        pattern = json.loads(model)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = re.compile(pattern.replace(r"\p{L}", _LETTERS).replace(r"\p{N}", _NUMBERS)).findall
        # Composed letters whose lower case does not depend on their neighbours, and signs.
        self.simple = re.compile("[\\t-\\r -~¡-ſ‐-‧‰-⁞€]*").fullmatch
        self.parts: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.split(text.lower()) if "<|" not in text and self.simple(text) else None for text in texts]
        if self.held > _MEMO_BYTES:
            self.parts.clear()
            self.held = 0
        new = list(set().union(*filter(None, split)).difference(self.parts))
        for part, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.parts[part] = array("I", found.ids).tobytes()
        encoded = [
            array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes() if parts is None else b"".join(map(self.parts.__getitem__, parts))
            for text, parts in zip(texts, split, strict=True)
        ]
        for part in new:
            if len(part) > _MEMO_LENGTH:
                del self.parts[part]
            else:
                self.held += _PART_BYTES + len(part) + len(self.parts[part])
        return encoded


@lru_cache(1)
def worker_encoder(model: str) -> Encoder:
    """This process's encoder, made once."""
    return Encoder(model)


def read_model(tokenizer_file: str) -> str:
    """The tokenizer file's text, read by the driver, so that executors need no copy of the file."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def encoded(batches: Iterator[pa.RecordBatch], model: str, end_id: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches with a ``text`` column, in slices, beside the ids of their texts with ``end_id`` behind.

    Ids are little-endian unsigned 32-bit numbers.
    """
    end = array("I", [end_id]).tobytes()
    for batch in slices(batches, "text", 4 << 20):
        found = worker_encoder(model).encode([text or "" for text in batch.column("text").to_pylist()])
        yield batch, [ids + end for ids in found]
