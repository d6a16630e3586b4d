"""Token ids of whole texts, with a cache of already encoded words."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_SPACE = r"[\s\v\x1c-\x1f\x{85}\pZ]"
#: Texts that may not be cut before every space: tokenizers treat a run of white space as a whole, and NUL marks the cuts.
_WHOLE = rf"{_SPACE} (?:{_SPACE}|\z)|\x00"
_MAX_WORDS = 400_000


def tokenizer_path(name: str) -> str:
    """The file of that name in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Encodes texts to little-endian unsigned 32-bit ids, exactly as the tokenizer does on the whole text.

    Byte-pair tokenizers split texts before a space that follows a word, so a text's
    ids are those of its space-separated pieces. Every distinct piece of a batch is
    looked up once. Encoded pieces are kept in two generations: when the younger one is
    full it becomes the older, whose pieces move back as they are used again.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        if len(self.words) > _MAX_WORDS:
            self.older, self.words = self.words, {}
        out = list(map(self.words.get, pieces))
        for find in (lambda missing: map(self.older.get, missing), self._encode):
            at = [i for i, ids in enumerate(out) if ids is None]
            missing = [pieces[i] for i in at]
            for i, piece, ids in zip(at, missing, find(missing)):
                out[i] = ids
                if ids is not None and len(piece) < 64:
                    self.words[piece] = ids
        return out

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text of a string array without NULLs."""
        whole = pc.match_substring_regex(texts, _WHOLE)
        split = pc.split_pattern(pc.replace_substring(pc.if_else(whole, "", texts), " ", "\0 "), "\0")
        pieces = split.flatten().dictionary_encode()
        known = self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        which = pieces.indices.to_numpy()
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts, size = np.cumsum(sizes) - sizes, sizes[which]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = np.frombuffer(b"".join(known), "<u4")[np.repeat(starts[which] - ends[:-1], size) + np.arange(ends[-1])]
        bounds = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])].tolist()
        out = [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        at = np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist()
        for i, encoded in zip(at, self._encode([texts[i].as_py() for i in at])):
            out[i] = encoded
        return out


@lru_cache(maxsize=2)
def word_cache(path: str) -> WordCache:
    """One cache per Python worker and tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordCache(path)
