"""Fast encoding of many texts with a byte-level tokenizer: each distinct piece is encoded once.

Texts are cut only where the split pattern of byte-level vocabularies always ends a token, whatever
stands around the cut, so the ids are those of the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from eventide.llm.words import text_bytes

#: Pieces and bytes that an encoder remembers; when there are more, it keeps those seen again.
KEPT_PIECES = 600_000
KEPT_BYTES = 12_000_000

_BYTES = np.arange(256)
_LETTER = (_BYTES | 0x20 >= ord("a")) & (_BYTES | 0x20 <= ord("z"))
_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
_MARK = _VISIBLE & ~_LETTER & ~((_BYTES >= ord("0")) & (_BYTES <= ord("9"))) & (_BYTES != ord("'"))
_WHITE = (_BYTES == 0x20) | (_BYTES >= 0x09) & (_BYTES <= 0x0D)


def cut_points(data: np.ndarray) -> np.ndarray:
    """Whether a token always begins at each byte, if all bytes belong to one text.

    That holds before a space with a visible character behind it, between a letter and a punctuation
    mark other than an apostrophe, before white space that follows a visible character, and after a
    single such white space. Only ASCII characters are judged.
    """
    letter, visible, mark, white = _LETTER[data], _VISIBLE[data], _MARK[data], _WHITE[data]
    cut = np.zeros(len(data), dtype=bool)
    cut[:-1] = (data[:-1] == 0x20) & visible[1:]
    cut[1:] |= letter[:-1] & mark[1:] | mark[:-1] & letter[1:] | visible[:-1] & white[1:]
    cut[2:] |= visible[:-2] & white[1:-1] & (data[1:-1] != 0x20) & visible[2:]
    return cut


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces seen before."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = np.zeros(max(vocabulary.values(), default=-1) + 1, dtype=np.int64)
        for token, rank in vocabulary.items():
            self.token_bytes[rank] = len(token.encode() if token in self.special else token)
        self._keep([], np.empty(0, dtype=np.int32), np.empty(0, dtype=np.int64))

    def _keep(self, pieces: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.known = dict(zip(pieces, range(len(pieces)), strict=True))
        self.bytes = sum(map(len, pieces))
        self.ids, self.sizes = ids, sizes
        self.again = np.zeros(len(pieces), dtype=bool)

    def _forget(self) -> None:
        """Keep the pieces that were seen again since the last time, if they leave room for others."""
        kept = self.again
        pieces = [piece for piece, keep in zip(self.known, kept.tolist(), strict=True) if keep]
        if 2 * len(pieces) > KEPT_PIECES or 2 * sum(map(len, pieces)) > KEPT_BYTES:
            pieces, kept = [], np.zeros(len(kept), dtype=bool)
        self._keep(pieces, self.ids[np.repeat(kept, self.sizes)], self.sizes[kept])

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces. Those with a space in front are encoded together and told apart by their bytes."""
        joins = [len(p) > 1 and p[0] == 0x20 and 0x20 < p[1] < 0x7F for p in pieces]
        together = [piece for piece, join in zip(pieces, joins, strict=True) if join]
        alone = [piece for piece, join in zip(pieces, joins, strict=True) if not join]
        ids, sizes = [self.ids], [self.sizes]
        for low in range(0, len(together), 10_000):
            part = together[low : low + 10_000]
            [encoded] = self.tokenizer.encode_batch_fast([b"".join(part).decode()], add_special_tokens=False)
            ids.append(np.array(encoded.ids, dtype=np.int32))
            ends = np.cumsum(self.token_bytes[ids[-1]])
            sizes.append(np.diff(np.searchsorted(ends, np.cumsum([0, *map(len, part)]), side="right")))
        for low in range(0, len(alone), 10_000):
            part = [piece.decode() for piece in alone[low : low + 10_000]]
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            ids.append(np.fromiter((i for piece in encoded for i in piece), dtype=np.int32))
            sizes.append(np.fromiter(map(len, encoded), dtype=np.int64, count=len(part)))
        pieces = together + alone
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces)), strict=True))
        self.bytes += sum(map(len, pieces))
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)
        self.again = np.concatenate([self.again, np.zeros(len(pieces), dtype=bool)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the offset where those of each text begin.

        Null texts have no ids. A text that spells out a special token is encoded in one piece.
        """
        data, first = text_bytes(texts)
        if not len(data):
            return np.empty(0, dtype=np.int32), np.zeros(len(texts) + 1, dtype=np.int64)
        cut = cut_points(data)
        for token in self.special:
            spelt = pc.match_substring(texts, token).fill_null(False).to_numpy(zero_copy_only=False)
            for row in np.flatnonzero(spelt):
                cut[first[row] : first[row + 1]] = False
        cut[first[:-1][np.diff(first) > 0]] = True
        begin = np.flatnonzero(cut)
        offsets = pa.py_buffer(np.append(begin, len(data)).astype(np.int64))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(begin), [None, offsets, pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        if len(self.known) > KEPT_PIECES or self.bytes > KEPT_BYTES:
            self._forget()
        distinct = pieces.dictionary.to_pylist()
        new = [piece for piece in distinct if piece not in self.known]
        old = len(self.known)
        self._learn(new)
        place = np.fromiter(map(self.known.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        self.again[place[place < old]] = True
        place = place[pieces.indices.to_numpy()]
        sizes = self.sizes[place]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        starts = (np.cumsum(self.sizes) - self.sizes)[place]
        at = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)
        return self.ids[at], ends[np.searchsorted(begin, first)]
