"""Token ids of many texts at once."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Pieces that an encoder remembers before it forgets those it hasn't met since last time.
REMEMBERED = 300_000
#: Pieces that are encoded as one text.
LINE = 200
#: Signs at which a word is cut if they follow a letter from a to z.
SIGNS = np.isin(np.arange(256), list(b".,!?;:*&%$#"))
LETTERS = np.isin(np.arange(256) | 32, np.arange(97, 123))


def pieces(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, cut again before a sign that follows a letter, and the index of each text's first piece (one more at the end)."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    inside = (data != 32) & (data - np.uint8(9) > 4)
    begin = inside.copy()
    begin[1:] &= ~inside[:-1] | SIGNS[data[1:]] & LETTERS[data[:-1]]
    starts = np.flatnonzero(begin)
    first = np.searchsorted(starts, np.cumsum([1, *(len(t) + 1 for t in texts)]))
    body = data[inside]
    offsets = np.append(np.flatnonzero(begin[inside]), len(body)).astype(np.int64)
    found = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(body)])
    return found.dictionary_encode(), first


class Encoder:
    """Encodes texts and appends an end id to each.

    A tokenizer that drops white space, and parts words from signs, gives a piece of a word the
    same ids wherever it stands; so each distinct piece is encoded once. Others get the whole texts.
    """

    def __init__(self, model: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(model)
        self.end = np.uint32(end_id).tobytes()
        a, b, c, self.mark = self._encode(["ab", ",.cd", "&&", ","])
        self.by_piece = len(self.mark) == 1 and self._encode(["ab,.cd&&\nab , && "]) == [a + b + c + a + self.mark + c]
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[bytes]) -> None:
        """Encode pieces. Those without a comma form lines in which a comma ends each."""
        alone = [w for w in new if b"," in w]
        self.known.update(zip(alone, (np.array(x, np.uint32).tobytes() for x in self._encode([w.decode() for w in alone]))))
        rest = [w for w in new if b"," not in w]
        lines = [b" , ".join([*rest[i : i + LINE], b""]).decode() for i in range(0, len(rest), LINE)]
        ids = np.fromiter(chain.from_iterable(self._encode(lines)), np.uint32)
        ends = np.flatnonzero(ids == self.mark[0])
        data = ids.tobytes()
        self.known.update(zip(rest, (data[4 * a : 4 * b] for a, b in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist()))))

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin (one more at the end)."""
        if not self.by_piece:
            found = [np.array(x, np.uint32).tobytes() + self.end for x in self._encode([t.decode() for t in texts])]
            return np.frombuffer(b"".join(found), np.uint32), np.cumsum([0, *map(len, found)]) // 4
        if len(self.known) > REMEMBERED:
            self.known, self.before = {}, self.known
        each, first = pieces(texts)
        distinct = each.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        self.known.update((w, self.before[w]) for w in new if w in self.before)
        self._learn([w for w in new if w not in self.before])
        found = [self.end, *map(self.known.__getitem__, distinct)]
        ids, ends = np.frombuffer(b"".join(found), np.uint32), np.cumsum([0, *map(len, found)]) // 4
        order = np.insert(each.indices.to_numpy() + 1, first[1:], 0)  # number 0 is the end id
        sizes = (ends[1:] - ends[:-1])[order]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return ids[np.repeat(ends[order] - total[:-1], sizes) + np.arange(total[-1])], total[first + np.arange(len(first))]


@lru_cache(maxsize=1)
def encoder(model: str, end_id: int) -> Encoder:
    """The encoder of a tokenizer's JSON text, kept by each Python worker."""
    return Encoder(model, end_id)
