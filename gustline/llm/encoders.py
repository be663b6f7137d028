"""Token ids of many whole texts at once.

Texts repeat their words, so each distinct stretch of text is tokenized once
and then looked up.  Texts are cut only where the byte-level tokenizers of the
``tokenizers`` library always cut as well: before a single white space between
two other characters, and between an ASCII letter and an ASCII full stop or
similar mark.  The result equals that of encoding the whole text.
"""

from __future__ import annotations

import os
import sys
import types
from itertools import chain

import numpy as np

from gustline.llm.words import SPACE, hash_words
from gustline.session import ship_by_value

_CODES = np.random.Generator(np.random.PCG64(77)).integers(1, 2**64 - 1, (2, 256), dtype=np.uint64)
_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK[list(b".,;:!?)")] = True
_JOINED = 1 << 16  # bytes of new stretches given to the tokenizer as one text
_AT_ONCE = 1 << 16  # characters after which the tokenizer's results are copied and dropped


def white_space(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to white space, that of Unicode included."""
    out = SPACE[data]
    lead = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    if len(lead):
        padded = np.append(data, np.zeros(2, np.uint8))
        a, b, c = data[lead], padded[lead + 1], padded[lead + 2]
        two = (a == 0xC2) & ((b == 0x85) | (b == 0xA0))
        general = (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF)) | (b == 0x81) & (c == 0x9F)
        three = (a == 0xE1) & (b == 0x9A) & (c == 0x80) | (a == 0xE2) & general | (a == 0xE3) & (b == 0x80) & (c == 0x80)
        for wide, size in ((two, 2), (three, 3)):
            for k in range(size):
                out[lead[wide] + k] = True
    return out


def spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places first, first + 1, ... of runs of the given sizes, one run after another."""
    ends = np.cumsum(size)
    return np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


class TextEncoder:
    """Encodes batches of texts with a byte-level BPE tokenizer given as JSON.

    ``special_as_text`` treats the strings of special tokens as plain text.
    ``most_known`` bounds how many distinct stretches are remembered.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False, most_known: int = 1 << 20):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.most_known = Tokenizer.from_str(tokenizer_json), most_known
        self.tokenizer.encode_special_tokens = special_as_text
        self.rewrites = self.tokenizer.normalizer is not None  # then white space is dropped, too
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.token_bytes[i] = len(token) if token in special else len(token.removesuffix(suffix))
        self._forget()

    def _forget(self) -> None:
        self.keys, self.checks = np.empty(0, np.uint64), np.empty(0, np.uint64)
        self.first, self.size, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of separately encoded texts, and how many each has."""
        # The tokenizer's results take about a hundred bytes for each token.
        group = np.cumsum([len(t) for t in texts], dtype=np.int64) // _AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        ids, size = [np.empty(0, np.uint32)], []
        for start, end in zip(cuts, cuts[1:]):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[start:end], add_special_tokens=False)]
            size += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        return np.concatenate(ids), np.array(size, np.int64)

    def _joined(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of stretches that can follow each other in one text; the bytes
        that the tokens stand for tell where each stretch ends."""
        places = spread(begin, end - begin)
        text, at = data[places].tobytes(), np.cumsum(end - begin)
        cuts = np.unique(np.append(at[np.searchsorted(at, np.arange(_JOINED, len(text), _JOINED))], len(text)))
        parts = [text[a:b].decode() for a, b in zip([0, *cuts[:-1]], cuts)]
        ids, _ = self._each(parts)
        if self.rewrites:
            rewrite = self.tokenizer.normalizer.normalize_str
            plain = "".join(part if part.isascii() else rewrite(part) for part in parts).encode()
            gaps = np.flatnonzero(SPACE[np.frombuffer(plain, np.uint8)])
            at = np.append(gaps[1:], len(plain)) - np.arange(1, len(gaps) + 1)
        reached = np.cumsum(self.token_bytes[ids])
        last = np.minimum(np.searchsorted(reached, at), len(ids) - 1)
        if len(last) != len(begin) or len(ids) != last[-1] + 1 or (reached[last] != at).any():
            return self._each([data[a:b].tobytes().decode() for a, b in zip(begin, end)])
        return ids, np.diff(last, prepend=-1)

    def _tokenize(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches in some order, their ids in that order, and how many each has."""
        white = white_space(data)
        apart = ~SPACE[data[begin]] | white[np.minimum(begin + 1, end - 1)] | white[end - 1]
        wide = np.append(0, np.cumsum(data > 127))
        wide = wide[end] > wide[begin]
        if self.rewrites:
            gaps = np.append(0, np.cumsum(white))
            apart |= gaps[end] - gaps[begin] > 1
        order = np.lexsort((wide, apart))
        begin, end, alone = begin[order], end[order], len(order) - int(apart.sum())
        ids, size = self._each([data[a:b].tobytes().decode() for a, b in zip(begin[alone:], end[alone:])])
        if alone:
            more, sizes = self._joined(data, begin[:alone], end[:alone])
            ids, size = np.concatenate((more, ids)), np.concatenate((sizes, size))
        return order, ids, size

    def _cuts(self, data: np.ndarray, filled: np.ndarray) -> np.ndarray:
        """Bytes at which a text may be cut; ``filled`` has the first byte of each text."""
        white = white_space(data)
        before, after = np.append(True, white[:-1]), np.append(white[1:], True)
        before[filled], after[filled[1:] - 1] = True, True
        cut = SPACE[data] & ~before & ~after
        cut[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
        return cut

    def _learn(self, data, begin, end, keys, checks) -> None:
        """Tokenize new stretches and remember their ids."""
        order, ids, size = self._tokenize(data, begin, end)
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate((self.ids, ids))
        known = zip((self.keys, self.checks, self.first, self.size), (keys[order], checks[order], first, size))
        known = [np.concatenate(pair) for pair in known]
        order = np.argsort(known[0], kind="stable")
        self.keys, self.checks, self.first, self.size = (column[order] for column in known)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, held as bytes with n + 1 row offsets, and n + 1 offsets of each text's ids."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        filled = np.unique(offsets[:-1][np.diff(offsets) > 0])
        cut = self._cuts(data, filled)
        cut[filled] = True
        begin = np.flatnonzero(cut)
        keys, rows = hash_words(data, offsets, (begin, np.append(begin[1:], len(data))), _CODES[0])
        checks = np.add.reduceat(_CODES[1][data], begin)
        if len(self.keys) > self.most_known:
            self._forget()
        distinct, sample, which = np.unique(keys, return_index=True, return_inverse=True)
        new = sample[~np.isin(distinct, self.keys, assume_unique=True)]
        if len(new):
            size = np.append(begin[1:], len(data))[new] - begin[new]
            end = np.cumsum(size)
            self._learn(data[spread(begin[new], size)], end - size, end, keys[new], checks[new])
        at = np.searchsorted(self.keys, distinct)[which]
        if (self.checks[at] != checks).any():  # two stretches share a hash
            ids, size = self._each([data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:])])
            return ids, np.append(0, np.cumsum(size))
        size = self.size[at]
        return self.ids[spread(self.first[at], size)], np.append(0, np.cumsum(size))[rows]


class PieceEncoder(TextEncoder):
    """The same for a SentencePiece BPE model that joins no space to a character
    before it, so texts can be cut before their spaces.

    Texts are given with the space that the model puts before them.  The id
    ``missing`` stands for a stretch that its pieces do not spell out.
    """

    def __init__(self, model: bytes, most_known: int = 1 << 20):
        from sentencepiece import SentencePieceProcessor

        self.pieces, self.most_known = SentencePieceProcessor(model_proto=model), most_known
        self.missing = self.pieces.get_piece_size()
        written = [self.pieces.id_to_piece(i) for i in range(self.missing)]
        if any("▁" in piece.lstrip("▁") for piece in written):
            raise ValueError("the model has pieces that reach over a space")
        self.spelled = [
            bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(written)
        ]
        self.token_bytes = np.fromiter(map(len, self.spelled), np.int64, self.missing)
        self._forget()

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.pieces.encode([t[1:] for t in texts], num_threads=1)
        found = [
            ids if b"".join(map(self.spelled.__getitem__, ids)) == text.encode() else [self.missing]
            for text, ids in zip(texts, found)
        ]
        size = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(size.sum())), size

    def _tokenize(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text = data.tobytes()
        return np.arange(len(begin)), *self._each([text[a:b].decode() for a, b in zip(begin.tolist(), end.tolist())])

    def _cuts(self, data: np.ndarray, filled: np.ndarray) -> np.ndarray:
        space = data == 32
        last = np.append(filled[1:], len(data)) - 1  # a space that ends a text stays with what is before it
        cut = space & ~np.append(False, space[:-1])
        cut[last] = False
        return cut


def kept_by_worker(build, *arguments):
    """``build(*arguments)``, kept in this Python worker for its next tasks so
    that they start with what it has learned; only the last one is kept."""
    kept = vars(sys.modules.setdefault("_gustline_worker", types.ModuleType("_gustline_worker")))
    key = (build.__qualname__, arguments)
    if kept.get("key") != key:
        kept.clear()
        kept.update(key=key, made=build(*arguments))
    return kept["made"]


ship_by_value(sys.modules[__name__])
