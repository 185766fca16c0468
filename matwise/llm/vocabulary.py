"""Token ids as the public ``tokenizers`` library gives them, at corpus speed."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from matwise.llm.byte_pairs import byte_letters
from matwise.llm.words import WordwiseEncoder, filled, slices

#: A word of Latin or Cyrillic letters. In lower case, İ is more than a letter.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ɏЀ-ҁҊ-ԯ]+").fullmatch


def read_definition(name: str, folder: str | None = None) -> str:
    """The JSON definition of a tokenizer file; the folder defaults to TOKENIZER_DIR.

    The driver reads it and ships it to the executors, so only the driver needs
    the file. A definition is a few megabytes, whatever the size of the corpus.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def library_encoder(definition: str) -> WordwiseEncoder:
    """An encoder backed by the ``tokenizers`` library, one per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    folds = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A\nB") == "a b"
    merge = tokenizer.model.tokenize
    of_byte = str.maketrans({b: letter for letter, b in byte_letters().items()})
    cut = tokenizer.pre_tokenizer and [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(" é")]
    direct = (
        (folds or tokenizer.normalizer is None) and cut == [("é" if folds else " é").encode().decode("latin-1").translate(of_byte)]
        and not any(t.content.strip().isalpha() for t in tokenizer.get_added_tokens_decoder().values())
    )

    def encode_words(words: list[str]) -> list[bytes]:
        # Merges start from a plain word whose bytes are written as the vocabulary's letters; a whole encoding costs more.
        found: list[bytes | None] = []
        for w in words:
            if direct and _PLAIN_WORD(w):
                start = w.strip(" ").lower() if folds else w
                found.append(array("I", [t.id for t in merge(start.encode().decode("latin-1").translate(of_byte))]).tobytes())
            else:
                found.append(None)
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, e in zip(rest, tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            found[i] = array("I", e.ids).tobytes()
        return found

    return WordwiseEncoder(encode_words, folds)


def text_ids(encoder: WordwiseEncoder, texts: pa.Array, end: int) -> Iterator[np.ndarray]:
    """Each text's ids (null: of an empty text) followed by the id ``end``."""
    last = np.array([end], "<u4")
    for part in slices(filled(texts)):
        ids, bounds = encoder.encode(part)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield np.concatenate([ids[a:b], last])
